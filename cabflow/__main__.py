"""``python -m cabflow JOB DATA_DIR [--out PATH]`` runs one job; see :mod:`cabflow.cli`."""

import sys

from cabflow.cli import main

sys.exit(main())
