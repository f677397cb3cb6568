"""Entry point for ``python -m tickerlake.llm`` and ``spark-submit``."""

from tickerlake.llm.cli import main

if __name__ == "__main__":
    main()
