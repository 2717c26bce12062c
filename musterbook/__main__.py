"""Entry point for ``python -m musterbook`` and for ``spark-submit``."""

from musterbook.cli import main

if __name__ == "__main__":
    main()
