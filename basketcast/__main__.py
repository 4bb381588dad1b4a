"""Entry point for ``python -m basketcast`` and for ``spark-submit``."""

from basketcast.cli import main

if __name__ == "__main__":
    main()
