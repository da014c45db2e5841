"""CLI entry point: `python -m billfold --help`."""

from billfold.cli import main

main()
