"""Entry point for ``python -m claimlens`` and ``spark-submit``."""

import sys

from claimlens.cli import main

sys.exit(main())
