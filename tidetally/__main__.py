"""Entry point for ``python -m tidetally`` and ``spark-submit``."""

import sys

from tidetally.cli import main

if __name__ == "__main__":
    sys.exit(main())
