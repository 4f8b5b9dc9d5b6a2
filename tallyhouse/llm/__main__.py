"""Command-line entry point: `python -m tallyhouse.llm <job> <data_dir> [options]`."""

from tallyhouse.cli import main
from tallyhouse.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
