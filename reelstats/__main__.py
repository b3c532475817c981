"""Entry point for ``python -m reelstats`` and for ``spark-submit reelstats/__main__.py``."""

from reelstats.cli import main

if __name__ == "__main__":
    main()
