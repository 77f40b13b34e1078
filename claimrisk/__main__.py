"""Entry point for ``python -m claimrisk``; can also be passed to ``spark-submit``."""

import sys

from claimrisk.cli import main

sys.exit(main())
