"""CLI entry point for ``python -m reelstats`` and ``spark-submit``."""

import sys

from reelstats.cli import main

if __name__ == "__main__":
    sys.exit(main())
