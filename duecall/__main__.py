"""Entry point for ``python -m duecall`` and ``spark-submit``."""

from duecall.cli import main

main()
