"""Entry point for ``python -m segmentry`` and application file for ``spark-submit``."""

import sys

from segmentry.cli import main

if __name__ == "__main__":
    sys.exit(main())
