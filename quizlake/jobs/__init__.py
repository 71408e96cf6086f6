"""Runnable jobs: one function per report or load step, taking ``(spark, folder)``.

``folder`` holds the stored tables (``<name>.parquet`` or ``<name>/``).  Jobs
that write (loads, merges, exports) put their outputs in a fresh folder below
the session's ``spark.checkpoint.dir`` and return what they wrote, read back.

Batch reports live in :mod:`quizlake.jobs.batch`, ingestion and storage in
:mod:`quizlake.jobs.loading`, streaming jobs in :mod:`quizlake.jobs.streams`
and model fitting in :mod:`quizlake.jobs.models`.  Many jobs have a DuckDB
statement beside them (``<job>.sql``) stating the same result over the same
tables; :func:`duckdb_statement` returns it.
"""

from __future__ import annotations

from importlib import resources


def statement_names() -> list[str]:
    """Names of the jobs that have a DuckDB statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def duckdb_statement(name: str) -> str:
    """The DuckDB statement stating job ``name``'s result over views named after the tables."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
