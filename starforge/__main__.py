"""Entry point for `python -m starforge` and spark-submit."""

import sys

from starforge.cli import main

sys.exit(main())
