"""Reference SQL for DuckDB: what each query returns, stated in plain SQL.

``sql/<query>.sql`` holds one query; ``sql/cte/<name>.sql`` holds a shared derived
table (stored pings, reduced trips, matched pings, ...).  A first line
``-- needs: a, b`` names the shared tables a file reads; ``reference_sql`` inlines
them as common table expressions in dependency order.  The SQL reads the stored
tables as views under their own names.  DuckDB has no spatial extension here, so
geometry is plain arithmetic on coordinates.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
CTE_DIR = os.path.join(SQL_DIR, "cte")

# Queries whose result holds a run_id: its values are a Spark hash that DuckDB
# cannot reproduce, so their SQL serves tests that compare the other columns.
OPEN_VALUE_QUERIES = {"position_ingest", "snap_pings", "fill_edge_gaps", "match_runs", "assign_runs"}

_NEEDS = re.compile(r"^--\s*needs:\s*(.+)$", re.MULTILINE)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def _source(name: str) -> str:
    for folder in (CTE_DIR, SQL_DIR):
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            return _read(path)
    raise KeyError(name)


def _needs(text: str) -> list[str]:
    m = _NEEDS.search(text)
    return [n.strip() for n in m.group(1).split(",")] if m else []


def compose(name: str) -> str:
    """Standalone SQL for one query, with its shared tables inlined."""
    order: list[str] = []

    def visit(dep: str) -> None:
        if dep in order:
            return
        for sub in _needs(_source(dep)):
            visit(sub)
        order.append(dep)

    body = _read(os.path.join(SQL_DIR, f"{name}.sql"))
    for dep in _needs(body):
        visit(dep)
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_source(dep).rstrip().rstrip(';')}\n)" for dep in order)
    lines = body.splitlines()
    code = [i for i, line in enumerate(lines) if line.strip() and not line.lstrip().startswith("--")]
    first = code[0] if code else 0
    if lines and re.match(r"\s*WITH\b", lines[first], re.IGNORECASE):
        lines[first] = re.sub(r"^\s*WITH\b", lambda _: f"WITH {ctes},\n", lines[first], flags=re.IGNORECASE)
        return "\n".join(lines)
    return f"WITH {ctes}\n{body}"


def query_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def reference_sql(include_open: bool = False) -> dict[str, str]:
    """Composed SQL per query; open-valued queries only when asked for."""
    return {n: compose(n) for n in query_names() if include_open or n not in OPEN_VALUE_QUERIES}
