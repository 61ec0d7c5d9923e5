"""Scalable, table-agnostic DataFrame operators."""
