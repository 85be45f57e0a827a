"""Command line for the corpus jobs. Takes the same arguments as ``python -m tabulearn``."""

from tabulearn.__main__ import main
from tabulearn.catalog import discover_jobs
from tabulearn.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
