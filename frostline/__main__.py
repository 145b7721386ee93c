"""CLI entry point for `python -m frostline` and `spark-submit`."""

import sys

from frostline.cli import main

if __name__ == "__main__":
    sys.exit(main())
