"""DuckDB SQL that states what each warehouse query returns.

Every ``<query>.sql`` file beside this module continues the ``WITH`` clause
of ``warehouse_tables.sql``, which rebuilds the warehouse tables over the five
landed feeds (registered as views named after the feed tables).  The test
suite runs the text in DuckDB and compares it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
# Folders holding query SQL: this one and the streaming jobs'.
_FOLDERS = (_HERE, _HERE.parent / "streaming")
BASE = "warehouse_tables"


def _file(name: str) -> Path:
    for folder in _FOLDERS:
        p = folder / f"{name}.sql"
        if p.exists():
            return p
    raise FileNotFoundError(f"no reference SQL for {name}")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql") if p.stem != BASE)


def reference_sql(name: str) -> str:
    """Full DuckDB statement for ``name``: the shared tables, then the query.

    A file that starts its own ``WITH`` clause stands alone.
    """
    body = _file(name).read_text().strip()
    if body.upper().startswith("WITH"):
        return f"{body}\n"
    base = (_HERE / f"{BASE}.sql").read_text()
    return f"{base.rstrip()}\n{body}\n"


def over_warehouse_tables(body: str) -> str:
    """A DuckDB statement that continues the shared warehouse ``WITH`` clause with ``body``."""
    base = (_HERE / f"{BASE}.sql").read_text()
    return f"{base.rstrip()}\n{body.strip()}\n"
