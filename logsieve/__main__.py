"""CLI entry point for ``python -m logsieve`` and ``spark-submit``."""

from logsieve.cli import main

main()
