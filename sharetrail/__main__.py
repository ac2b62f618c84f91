"""Entry point for ``python -m sharetrail``."""

import sys

from sharetrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
