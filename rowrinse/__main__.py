"""Entry point for ``python -m rowrinse`` and for ``spark-submit``."""

import sys

from rowrinse.cli import main

if __name__ == "__main__":
    sys.exit(main())
