"""CLI entry point. Run with ``python -m hopscope``, or pass this file to ``spark-submit``."""

from hopscope.cli import main

if __name__ == "__main__":
    main()
