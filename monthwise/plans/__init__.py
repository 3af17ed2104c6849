"""End-to-end jobs. Each takes a SparkSession and a directory of input tables and returns its result.

Jobs that write also take an ``output`` directory, which defaults to a new directory under the
session's shared checkpoint directory. Where a job can be expressed in SQL, ``sql/`` holds the
equivalent DuckDB query as an independent specification for the tests.
"""

import re
from importlib import resources


def load_specification_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, recursively replacing each ``${other}`` with the contents of that SQL file."""
    text = (
        resources.files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: load_specification_sql(match[1]), text)
