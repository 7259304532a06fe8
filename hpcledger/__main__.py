"""CLI entry point for ``python -m hpcledger`` and ``spark-submit``."""

from hpcledger.cli import main

if __name__ == "__main__":
    main()
