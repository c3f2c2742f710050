"""Entry point for ``python -m karvan`` and for ``spark-submit``."""

import sys

from karvan.cli import main

sys.exit(main())
