"""CLI entry point: run ``python -m creelhouse``, or pass this file to ``spark-submit``."""

import sys

from creelhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
