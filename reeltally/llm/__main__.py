"""Entry point for the corpus CLI, run with `python -m reeltally.llm` or `spark-submit`."""

import sys

from reeltally.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
