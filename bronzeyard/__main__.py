"""CLI entry point for ``python -m bronzeyard`` and ``spark-submit``."""

from bronzeyard.cli import main

main()
