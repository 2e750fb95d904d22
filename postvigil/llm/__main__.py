"""Run a corpus query: ``python -m postvigil.llm COMMAND CORPUS``."""

from postvigil.catalog import find_entry_points
from postvigil.cli import main
from postvigil.llm import queries

if __name__ == "__main__":
    main(commands=find_entry_points([queries]))
