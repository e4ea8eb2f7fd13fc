"""Entry point for ``python -m wattweave`` and spark-submit."""

from wattweave.cli import main

main()
