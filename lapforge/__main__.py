"""CLI entry point for ``python -m lapforge`` and ``spark-submit``."""

import sys

from lapforge.cli import main

if __name__ == "__main__":
    sys.exit(main())
