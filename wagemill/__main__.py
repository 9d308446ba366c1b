"""Entry point for ``python -m wagemill`` and ``spark-submit``."""

from wagemill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
