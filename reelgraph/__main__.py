"""CLI entry point for ``python -m reelgraph`` and ``spark-submit``."""

from reelgraph.cli import main

if __name__ == "__main__":
    main()
