"""Run a job from the command line: ``python -m tillbook JOB DATA_DIR [options]``."""

from tillbook.cli import main

if __name__ == "__main__":
    main()
