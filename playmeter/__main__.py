"""Entry point for ``python -m playmeter`` and ``spark-submit``."""

import sys

from playmeter.cli import main

sys.exit(main())
