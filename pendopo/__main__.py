"""CLI entry point for `python -m pendopo` and `spark-submit`."""

import sys

from pendopo.cli import main

if __name__ == "__main__":
    sys.exit(main())
