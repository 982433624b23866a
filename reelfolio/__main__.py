"""Entry point for `python -m reelfolio` and for `spark-submit`."""

from reelfolio.cli import main

if __name__ == "__main__":
    main()
