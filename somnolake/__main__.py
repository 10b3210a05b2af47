"""Entry point for ``python -m somnolake`` and ``spark-submit``."""

import sys

from somnolake.cli import main

sys.exit(main())
