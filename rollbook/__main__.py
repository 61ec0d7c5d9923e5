"""CLI entry point for ``python -m rollbook`` and ``spark-submit``."""

import sys

from rollbook.cli import main

sys.exit(main())
