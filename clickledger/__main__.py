"""Entry point for `python -m clickledger` and `spark-submit`."""

from clickledger.cli import main

if __name__ == "__main__":
    main()
