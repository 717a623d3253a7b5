"""CLI entry point for ``python -m farehouse`` and ``spark-submit``."""

from farehouse.cli import main

if __name__ == "__main__":
    main()
