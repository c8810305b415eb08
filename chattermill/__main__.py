"""CLI entry point. Run ``python -m chattermill`` or pass this file to ``spark-submit``."""

from chattermill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
