"""CLI entry point for the corpus jobs: ``python -m weighbridge.llm JOB DATA_DIR [options]``."""

from weighbridge.cli import main
from weighbridge.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
