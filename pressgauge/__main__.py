"""Entry point for ``python -m pressgauge``."""

import sys

from pressgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
