"""Run a job with ``python -m lotledger``, or by passing this file to ``spark-submit``."""

from lotledger.cli import main

if __name__ == "__main__":
    main()
