"""CLI entry point for ``python -m panelbook``."""

from panelbook.cli import main

main()
