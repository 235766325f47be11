"""Run a job with ``python -m gapsight``, or by passing this file to ``spark-submit``."""

from gapsight.cli import main

if __name__ == "__main__":
    main()
