"""CLI entry point for ``python -m seriesprep`` and ``spark-submit``."""

from seriesprep.cli import main

if __name__ == "__main__":
    main()
