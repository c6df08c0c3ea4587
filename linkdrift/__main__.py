"""Entry point for `python -m linkdrift` and for spark-submit."""

import sys

from linkdrift.cli import main

if __name__ == "__main__":
    sys.exit(main())
