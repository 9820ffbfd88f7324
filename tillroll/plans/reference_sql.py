"""DuckDB SQL stating what each query returns, for testing the Spark plans.

Each file `sql/<query>.sql` reads the tables as views named after them
(store_sales, store, store_sales_text, store_text), with every parameter at
its default.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
