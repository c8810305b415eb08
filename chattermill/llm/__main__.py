"""Entry point for running the corpus operators with ``python -m chattermill.llm`` or ``spark-submit``."""

from chattermill.llm.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
