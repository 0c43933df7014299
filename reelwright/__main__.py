"""CLI entry point for ``python -m reelwright`` and ``spark-submit``."""

from reelwright.cli import main

if __name__ == "__main__":
    main()
