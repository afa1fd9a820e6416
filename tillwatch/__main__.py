"""Entry point for ``python -m tillwatch`` and for ``spark-submit``."""

import sys

from tillwatch.cli import main

sys.exit(main())
