"""DuckDB reference queries for cross-checking job output on a second engine.

Each package keeps its queries in its ``sql`` folder. They favour readability over performance.
A query can select from another by file name, and can apply the macros below to a column.
"""

import re
from pathlib import Path

from starload.functions.text import WHITESPACE

_WHITESPACE_SQL = " || ".join(f"chr({ord(char)})" for char in WHITESPACE)

# DuckDB upper-cases one character at a time, so the sharp s is expanded to SS explicitly.
_SQL_MACROS = {
    "trimmed": rf"trim(\1, {_WHITESPACE_SQL})",
    "cleaned": rf"upper(replace(trim(\1, {_WHITESPACE_SQL}), 'ß', 'SS'))",
    "in_calendar": r"(year(\1) BETWEEN 2020 AND 2030)",
    "day_key": r"CAST(strftime(\1, '%Y%m%d') AS INTEGER)",
    "month_key": r"CAST(strftime(\1, '%Y%m') AS INTEGER)",
    "money": r"CAST(coalesce(sum(\1), 0) AS DECIMAL(38, 4))",
}

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_crosscheck_sql(name: str) -> str:
    """Return the named query with its dependencies inlined as CTEs and its macros expanded.

    The query reads from views named after the source tables.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        query = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"(?:FROM|JOIN)\s+(\w+)", query):
            if dependency in _SQL_FILES and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = query

    add_cte(name)
    sql = "WITH " + ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    for macro, expansion in _SQL_MACROS.items():
        sql = re.sub(rf"\b{macro}\(([\w.]+)\)", expansion, sql)
    return f"{sql}\nSELECT * FROM {name}"
