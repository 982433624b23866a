"""Run a corpus job from the command line: `python -m reelfolio.llm JOB DATA_DIR [options]`."""

from reelfolio.cli import discover_jobs, main
from reelfolio.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
