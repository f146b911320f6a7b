"""Run the CLI with ``python -m trusswork``, or pass this file to ``spark-submit``."""

import sys

from trusswork.cli import main

if __name__ == "__main__":
    sys.exit(main())
