"""Entry point for ``python -m panelgrade`` and for ``spark-submit``."""

import sys

from panelgrade.cli import main

if __name__ == "__main__":
    sys.exit(main())
