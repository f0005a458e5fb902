"""CLI entry point for ``python -m newsloom``."""

import sys

from newsloom.cli import main

sys.exit(main())
