"""Command-line entry point for the corpus jobs: ``python -m duecall.llm <job>``."""

from duecall import cli
from duecall.llm import jobs

if __name__ == "__main__":
    cli.main(offered=cli.get_module_jobs(jobs))
