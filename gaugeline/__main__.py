"""Entry point for ``spark-submit`` and ``python -m gaugeline``."""

import logging
import sys

from gaugeline.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugeline").setLevel(logging.INFO)
    sys.exit(main())
