"""CLI entry point: ``python -m matchlytics --help``."""

from matchlytics.cli import main

main()
