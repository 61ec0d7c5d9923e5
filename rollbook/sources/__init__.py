"""Data sources and sinks: feeds, stored tables, files, pages and databases."""
