"""Entry point for `python -m wayledger` and spark-submit."""

from wayledger.cli import main

if __name__ == "__main__":
    main()
