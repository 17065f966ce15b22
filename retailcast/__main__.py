"""Entry point for ``python -m retailcast`` and for ``spark-submit``."""

import sys

from retailcast.cli import main

sys.exit(main())
