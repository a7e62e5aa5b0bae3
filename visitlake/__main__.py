"""Entry point for `python -m visitlake` and for spark-submit."""

import sys

from visitlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
