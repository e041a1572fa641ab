"""Run the CLI with ``python -m catalogkit`` or ``spark-submit catalogkit/__main__.py``."""

import sys

from catalogkit.cli import main

if __name__ == "__main__":
    sys.exit(main())
