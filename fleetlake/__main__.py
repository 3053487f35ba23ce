"""``python -m fleetlake``: see :mod:`fleetlake.cli`."""

import sys

from fleetlake.cli import main

sys.exit(main())
