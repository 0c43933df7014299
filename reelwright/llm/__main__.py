"""CLI entry point for ``python -m reelwright.llm`` and ``spark-submit``."""

from reelwright.llm.cli import main

if __name__ == "__main__":
    main()
