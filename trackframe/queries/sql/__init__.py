"""Reference implementations of the queries in DuckDB SQL, over views named after the tables.

Tests compare each query with the SQL file of the same name. A ``{{name}}`` placeholder includes another file.
"""

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    template = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
