"""Command line: ``python -m shelfwise.llm <report> <data_dir> [options]``."""

from shelfwise.__main__ import main
from shelfwise.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
