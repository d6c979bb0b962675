"""Command-line entry point for ``python -m biograft`` and ``spark-submit``."""

import sys

from biograft.cli import main

if __name__ == "__main__":
    sys.exit(main())
