"""Command-line entry point for the corpus jobs: `python -m wayledger.llm`."""

from wayledger.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
