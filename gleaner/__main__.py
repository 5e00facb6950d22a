"""CLI entry point for ``python -m gleaner`` and ``spark-submit gleaner/__main__.py``."""

from gleaner.cli import main

if __name__ == "__main__":
    main()
