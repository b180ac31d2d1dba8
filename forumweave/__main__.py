"""CLI entry point for ``python -m forumweave`` and ``spark-submit``."""

import sys

from forumweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
