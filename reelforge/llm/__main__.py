"""Command-line entry point for the corpus jobs: ``python -m reelforge.llm --help``."""

import sys

from reelforge.cli import main
from reelforge.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
