"""Entry point for running the jobs with ``python -m tillroll.llm`` or ``spark-submit``."""

from tillroll.llm.cli import main

if __name__ == "__main__":
    main()
