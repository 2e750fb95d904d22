"""Run with ``python -m postvigil``, or pass this file to ``spark-submit``."""

from postvigil.cli import main

if __name__ == "__main__":
    main()
