"""CLI entry point for the corpus jobs: ``python -m holdfast.llm JOB DATA_DIR [options]``."""

import sys

from holdfast.catalog import get_module_jobs
from holdfast.cli import main
from holdfast.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=list(get_module_jobs(jobs).values())))
