"""Entry point for ``python -m lotwatch`` and ``spark-submit``."""

from lotwatch.cli import main

if __name__ == "__main__":
    main()
