"""Entry point for running the corpus jobs with ``python -m lotwatch.llm`` or ``spark-submit``."""

from lotwatch.llm.cli import main

if __name__ == "__main__":
    main()
