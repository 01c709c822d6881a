"""Entry point of ``python -m candleworks``."""

from candleworks.cli import main

main()
