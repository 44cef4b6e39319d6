"""CLI entry point for ``python -m stakewatch`` and ``spark-submit``."""

from stakewatch.cli import main

main()
