"""Plain SQL statements of what queries return, for testing against DuckDB.

Each ``plans/sql/<query>.sql`` file states a query's result over the landed
tables (registered as views under their names) in portable SQL, written
independently of the Spark plans; tests compare the two.  A file whose
first line is ``-- with: _warehouse`` is prefixed with the shared common
table expressions of ``_warehouse.sql`` (staging, histories, dimensions,
facts), so it can select from them by name.
"""

from __future__ import annotations

from importlib import resources

_WITH = "-- with: "


def _text(name: str) -> str:
    return (resources.files("climatrail.plans") / "sql" / f"{name}.sql").read_text()


def compose(body: str) -> str:
    """Expand a ``-- with: <ctes>`` header into a single WITH statement."""
    if not body.startswith(_WITH):
        return body
    header, rest = body.split("\n", 1)
    shared = "\n".join(
        line for line in _text(header[len(_WITH):].strip()).splitlines() if not line.startswith("--")
    )
    rest = rest.strip()
    sep = " " if rest.upper().startswith("SELECT") else ",\n"
    return f"WITH {shared.strip()}{sep}{rest}\n"


def query_sql_texts() -> dict[str, str]:
    folder = resources.files("climatrail.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        name = entry.name
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[: -len(".sql")]] = compose(entry.read_text())
    return out
