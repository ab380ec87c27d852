"""Entry point for ``python -m trialveil`` and ``spark-submit``."""

import sys

from trialveil.cli import main

if __name__ == "__main__":
    sys.exit(main())
