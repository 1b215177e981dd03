"""``python -m tickloom``: see :mod:`tickloom.cli`."""

import sys

from tickloom.cli import main

sys.exit(main())
