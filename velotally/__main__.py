"""CLI entry point for ``python -m velotally`` and ``spark-submit``."""

import sys

from velotally.cli import main

if __name__ == "__main__":
    sys.exit(main())
