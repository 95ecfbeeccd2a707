"""Run a job with ``python -m sparkrefine``, or by passing this file to ``spark-submit``."""

from sparkrefine.cli import main

if __name__ == "__main__":
    main()
