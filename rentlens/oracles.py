"""Independent DuckDB SQL for queries whose result plain SQL can state.

Each ``rentlens/plans/sql/<query>.sql`` file holds one query over the raw
tables (registered as views under their own names); the shared CTEs of
``listings_after_loads.sql`` (validation, typing and the upsert of the second
load) and ``star_schema.sql`` (host history, dimensions, fact) are prepended.  Tests compare each job with its SQL."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
SHARED = ("listings_after_loads", "star_schema")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def oracle_sql() -> dict[str, str]:
    shared = ",\n".join(_strip_comments((SQL_DIR / f"{name}.sql").read_text()).strip() for name in SHARED)
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem in SHARED:
            continue
        out[path.stem] = f"WITH {shared}\n{_strip_comments(path.read_text())}"
    return out


ORACLE_SQL: dict[str, str] = oracle_sql()
