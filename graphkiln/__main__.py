"""Entry point for ``python -m graphkiln``."""

import sys

from graphkiln.cli import main

if __name__ == "__main__":
    sys.exit(main())
