"""CLI entry point for ``python -m weirhouse`` and spark-submit."""

import sys

from weirhouse.cli import main

sys.exit(main())
