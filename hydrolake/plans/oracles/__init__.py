"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named for the query it states and reads the raw tables as views
under their table names. Tests run these statements and compare the rows with
the Spark query; they are a second, independent statement of the rules.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Query name -> SQL text, for every statement in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
