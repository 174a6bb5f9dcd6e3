"""CLI entry point for ``python -m aislecast`` and spark-submit."""

from aislecast.cli import main

if __name__ == "__main__":
    main()
