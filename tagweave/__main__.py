"""CLI entry point for both ``python -m tagweave`` and ``spark-submit``."""

from tagweave.cli import main

if __name__ == "__main__":
    main()
