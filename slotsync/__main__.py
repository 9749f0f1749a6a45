"""CLI entry point: ``python -m slotsync``."""

import sys

from slotsync.cli import main

sys.exit(main())
