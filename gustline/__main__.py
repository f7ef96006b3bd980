"""Entry point for ``python -m gustline`` and ``spark-submit``."""

from gustline.cli import main

main()
