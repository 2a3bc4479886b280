"""CLI entry point for ``python -m crewlens`` and ``spark-submit``."""

import sys

from crewlens.cli import main

sys.exit(main())
