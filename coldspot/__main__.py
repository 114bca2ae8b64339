"""CLI entry point for ``python -m coldspot`` and ``spark-submit``."""

from coldspot.cli import main

if __name__ == "__main__":
    main()
