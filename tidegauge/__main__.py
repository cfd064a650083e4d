"""Entry point for ``python -m tidegauge`` and ``spark-submit``."""

from tidegauge.cli import main

if __name__ == "__main__":
    main()
