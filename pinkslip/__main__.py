"""Entry point for ``python -m pinkslip`` and for ``spark-submit``."""

from pinkslip.cli import main

if __name__ == "__main__":
    main()
