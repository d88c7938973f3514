"""Entry point for ``python -m trackrecord`` and ``spark-submit``."""

from trackrecord.cli import main

if __name__ == "__main__":
    main()
