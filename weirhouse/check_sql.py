"""Build the DuckDB reference queries that the tests compare Spark results against.

Each package stores its queries in its ``sql`` folder, one file per result. A file may select from the raw
tables or from any other file by name, and may apply the parsing and cleaning macros below to a column.
"""

import re
from pathlib import Path

_NUMBER = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_SPACE = r"\t-\r \x{85}\p{Z}"

_CELL_RULES = {
    "as_amount": f"CASE WHEN regexp_full_match(CELL, {_NUMBER}) THEN TRY_CAST(trim(CELL) AS DECIMAL(18, 4)) END",
    "as_integer": (
        f"CASE WHEN regexp_full_match(CELL, {_NUMBER}) AND TRY_CAST(trim(CELL) AS DECIMAL(38, 18)) % 1 = 0"
        " THEN TRY_CAST(TRY_CAST(trim(CELL) AS DECIMAL(38, 18)) AS BIGINT) END"
    ),
    "as_time": (
        r"CASE WHEN regexp_full_match(CELL, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')"
        " AND trim(CELL) NOT LIKE '0000%' THEN TRY_CAST(trim(CELL) AS TIMESTAMP) END"
    ),
    "as_text": (
        "CASE WHEN CELL NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',"
        " '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN CELL END"
    ),
    "stripped": "regexp_replace(CELL, '^[<space>]+|[<space>]+$', '', 'g')",
    "tidy": "regexp_replace(coalesce(CELL, ''), '^[<space>]+|[<space>]+$', '', 'g')",
}
_RULE_CALL = re.compile(rf"\b({'|'.join(_CELL_RULES)})\(([\w.]+)\)")
_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Map each query name to its SQL file, searching this library and the packages under ``extra_dirs``."""
    return {
        path.stem: path
        for root_dir in (Path(__file__).parent, *extra_dirs)
        for path in root_dir.glob("*/sql/*.sql")
    }


def build_check_sql(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as common table expressions."""
    sql_files = find_sql_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in _TABLE_REFERENCE.findall(sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = _RULE_CALL.sub(
            lambda match: _CELL_RULES[match[1]].replace("CELL", match[2]), sql
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}".replace("<space>", _SPACE)
