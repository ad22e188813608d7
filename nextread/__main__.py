"""Entry point for ``python -m nextread``."""

from nextread.cli import main

main()
