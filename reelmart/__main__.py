"""CLI entry point. Run with `python -m reelmart` or `spark-submit reelmart/__main__.py`."""

import sys

from reelmart.cli import main

sys.exit(main())
