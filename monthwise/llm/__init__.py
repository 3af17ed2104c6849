"""Preparing text corpora for language-model training: filters, duplicate removal, mixing and output formats.

The rest of the library does not depend on this package. Each operator's module holds its algorithm
and a job that takes a session and a folder of Parquet tables. Jobs that write files take an ``output``
path; without one they use the session's shared folder. ``sql/`` states the jobs' results where SQL can.
"""

from importlib import resources


def specification_sql(name: str) -> str:
    """The DuckDB statement of a job's result."""
    return (
        resources.files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
