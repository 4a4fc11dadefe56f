"""CLI entry point for ``python -m tillvoice`` and ``spark-submit``."""

from tillvoice.cli import main

if __name__ == "__main__":
    main()
