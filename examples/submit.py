"""Entry point script for running the framevec CLI with spark-submit."""

import sys

from framevec.cli import main

if __name__ == "__main__":
    sys.exit(main())
