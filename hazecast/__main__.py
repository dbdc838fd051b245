"""CLI entry point for ``python -m hazecast`` and ``spark-submit hazecast/__main__.py``."""

from hazecast.cli import main

main()
