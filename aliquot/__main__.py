"""Entry point for ``python -m aliquot`` and ``spark-submit``."""

from aliquot.cli import main

main()
