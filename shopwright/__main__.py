"""CLI entry point for `python -m shopwright` and `spark-submit shopwright/__main__.py`."""

import sys

from shopwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
