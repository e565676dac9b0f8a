"""CLI entry point for the text jobs: ``python -m millwatch.llm JOB INPUT [options]``."""

from millwatch import llm
from millwatch.__main__ import main
from millwatch.catalog import jobs

if __name__ == "__main__":
    main(available=jobs(packages=[llm]))
