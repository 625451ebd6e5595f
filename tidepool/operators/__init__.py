"""DataFrame-to-DataFrame jobs, grouped by subject."""

from pathlib import Path

_HERE = Path(__file__).parent


def duckdb_statement(name: str) -> str:
    """Text of the DuckDB statement ``<name>.sql`` kept beside the operators.

    Each one states, independently of the Spark code, what a job returns;
    the tests run it over the same tables and compare the results.
    """
    return (_HERE / f"{name}.sql").read_text()
