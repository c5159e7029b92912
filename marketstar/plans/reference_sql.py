"""DuckDB SQL stating what reports return, an independent second
implementation the tests compare the Spark jobs with.

``sql/warehouse_tables.sql`` builds the warehouse tables as CTEs over the
seven raw extracts (registered as views under their table names); each
``sql/<report>.sql`` is one report over them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "warehouse_tables"


def report_sql(name: str) -> str:
    """The DuckDB SQL of one report, warehouse CTEs included."""
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"{prelude}\n{body}"


def reference_sql() -> dict[str, str]:
    """Report name -> DuckDB SQL, for every report that has one."""
    return {p.stem: report_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != PRELUDE}
