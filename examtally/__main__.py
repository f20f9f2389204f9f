"""CLI entry point. Run ``python -m examtally`` or pass this file to ``spark-submit``."""

from examtally.cli import main

if __name__ == "__main__":
    main()
