"""Expected-result SQL (DuckDB dialect) stating what some jobs return.

Each ``<package>/sql/<job>.sql`` file, beside the job's code, computes the
job's expected result directly from the input tables, registered as views
under their table names.  The test suite runs the Spark job and the SQL over
the same Parquet files and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = [Path(__file__).parent / "plans" / "sql", Path(__file__).parent / "streaming" / "sql"]

ORACLE_SQL: dict[str, str] = {p.stem: p.read_text() for d in SQL_DIRS for p in sorted(d.glob("*.sql"))}
