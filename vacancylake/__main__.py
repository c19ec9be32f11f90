"""Entry point for ``python -m vacancylake`` and ``spark-submit``."""

from vacancylake.cli import main

if __name__ == "__main__":
    main()
