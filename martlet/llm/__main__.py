"""CLI entry point for the corpus jobs: ``python -m martlet.llm <job> --source <folder> [--save <folder>]``."""

from martlet.cli import main
from martlet.llm import jobs
from martlet.plans.catalog import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
