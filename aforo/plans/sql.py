"""DuckDB statements that state, in plain SQL, what some jobs return.

Each ``NAME.sql`` beside the job modules computes the result of job NAME
from the landed tables registered as views under their table names. The
tests run both and compare; the statements are independent of the Spark
code, written from the job definitions.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    """Map job name -> DuckDB SQL text."""
    folder = resources.files("aforo.plans")
    return {p.name[: -len(".sql")]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
