"""Entry point for ``python -m martlet`` and ``spark-submit``."""

from martlet.cli import main

if __name__ == "__main__":
    main()
