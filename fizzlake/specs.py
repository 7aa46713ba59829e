"""Reference SQL, in the DuckDB dialect, that specifies each query's expected output.

Each package keeps its specs in its ``sql`` folder, named after the query. They share no code with
the Spark jobs, so tests can compare the two independent implementations. A spec declares its shared
dependencies with a ``-- with: a, b`` line and may apply the macros below to a column.
"""

import re
from pathlib import Path

SQL_MACROS = {
    "as_integer": (
        "CASE WHEN regexp_full_match(@, ' *[+-]?[0-9]+ *') THEN try_cast(@ AS INTEGER) END"
    ),
    "as_number": (
        "CASE WHEN regexp_full_match(@, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
        " AND isfinite(try_cast(@ AS DOUBLE)) THEN try_cast(@ AS DOUBLE) END"
    ),
    "as_date": (
        "CASE WHEN contains(@, '0000') THEN NULL"
        " WHEN regexp_full_match(@, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')"
        " THEN try_strptime(trim(@), '%Y-%m-%d')::DATE"
        " WHEN regexp_full_match(@, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *')"
        " THEN try_strptime(trim(@), '%m/%d/%Y')::DATE END"
    ),
    "conformed": (
        r"upper(replace(trim(regexp_replace(@, '[ \t\r\n\xA0]+', ' ', 'g'), ' '), 'ß', 'ss'))"
    ),
    "sum_to_cents": "coalesce(round(sum(try_cast(@ AS DECIMAL(38, 6))), 2), 0)::DOUBLE",
    "in_utc": "make_timestamp(epoch_us(@))",
}

_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(([\w.]+)\)")
_DEPENDENCY_PATTERN = re.compile(r"^-- with: (.+)\n", re.MULTILINE)


def build_spec_sql(name: str) -> str:
    """Build a self-contained query for a spec, with dependencies as CTEs and macros expanded.

    The query reads from views named after the input tables.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        (sql_file,) = Path(__file__).parent.glob(f"*/sql/{cte_name}.sql")
        sql = sql_file.read_text(encoding="utf-8")
        for line in _DEPENDENCY_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, _DEPENDENCY_PATTERN.sub("", sql))

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return _MACRO_CALL_PATTERN.sub(
        lambda match: f"({SQL_MACROS[match[1]].replace('@', match[2])})",
        f"WITH {cte_definitions}\nSELECT * FROM {name}",
    )
