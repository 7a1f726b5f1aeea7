"""Command-line entry point for this package's jobs: ``python -m tillbook.llm JOB DATA_DIR``."""

from tillbook.cli import main
from tillbook.llm import jobs
from tillbook.plans.catalog import jobs_in

if __name__ == "__main__":
    main(jobs=jobs_in(jobs))
