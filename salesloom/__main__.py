"""CLI entry point for ``python -m salesloom`` and spark-submit."""

import sys

from salesloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
