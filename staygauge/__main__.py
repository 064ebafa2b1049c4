"""Entry point for ``python -m staygauge``."""

import sys

from staygauge.cli import main

sys.exit(main())
