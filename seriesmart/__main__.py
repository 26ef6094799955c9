"""Entry point for ``python -m seriesmart`` and ``spark-submit``."""

from seriesmart.cli import main

if __name__ == "__main__":
    main()
