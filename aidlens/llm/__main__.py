"""Run a corpus job with `python -m aidlens.llm`."""

import sys

from aidlens.cli import main
from aidlens.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
