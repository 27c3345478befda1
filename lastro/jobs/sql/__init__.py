"""Reference implementations of the jobs in plain DuckDB SQL.

The queries favour clarity over performance, and the tests compare each job's output with its
reference query. A query may select from the raw tables and, by name, from any other SQL file here.
Surrogate keys and other implementation-defined values are omitted.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_WHITESPACE_PATTERN = r"[ \t\r\n\x{a0}]"
_AMOUNT_PATTERN = r"-?(R\$ ?)?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?"

# Macros for parsing raw columns. They expand in order, so each may use those defined after it.
_MACROS = {
    "read_id": r"regexp_replace(clean(@), '^0+([0-9]+)$', '\1')",
    "read_date": (
        r"(CASE WHEN regexp_full_match(clean(@), '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}')"
        " AND NOT contains(@, '0000')"
        " THEN try_strptime(clean(@), ['%Y-%m-%d', '%d/%m/%Y'])::DATE END)"
    ),
    "read_amount": (
        "(CASE WHEN is_amount(@) THEN try_cast(try_cast("
        "replace(regexp_replace(clean(@), '[R$ .]', '', 'g'), ',', '.')"
        " AS DECIMAL(38,2)) AS DECIMAL(18,2)) END)"
    ),
    "is_amount": f"regexp_full_match(clean(@), '{_AMOUNT_PATTERN}')",
    "digits": "nullif(regexp_replace(@, '[^0-9]', '', 'g'), '')",
    "fold": (
        f"regexp_replace(translate(regexp_replace(upper(clean(@)), '{_WHITESPACE_PATTERN}+', ' ', 'g'),"
        r" 'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ', 'AAAAAEEEEIIIIOOOOOUUUUCN'), '[\x{300}-\x{36f}]', '', 'g')"
    ),
    "clean": f"nullif(regexp_replace(@::VARCHAR, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')",
    "utc": "make_timestamp(epoch_us(@))",
}


def names() -> set[str]:
    return {path.stem for path in _SQL_DIR.glob("*.sql")}


def build_statement(name: str, *extra_folders: Path) -> str:
    """Build a single SQL statement for the named query, including its dependencies as CTEs."""
    folders = (_SQL_DIR, *extra_folders)
    sql_files = {path.stem: path for folder in folders for path in folder.glob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = _expand_macros(sql)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _expand_macros(sql: str) -> str:
    for name, template in _MACROS.items():
        sql = re.sub(
            rf"\b{name}\(([\w.]+)\)", lambda match: template.replace("@", match[1]), sql
        )
    return sql
