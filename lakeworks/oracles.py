"""DuckDB statements of what some jobs return, used to test the Spark plans.

Each ``.sql`` file beside the plans (``lakeworks/plans/sql/<job>.sql``) is written
independently of the Spark code, over views named after the input tables. A statement may
read ``clean_traffic`` or ``clean_weather``; those are then prepended as common table
expressions, so every returned statement reads only the input tables.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
DERIVED = ("clean_traffic", "clean_weather")


def _body(name: str) -> str:
    lines = [ln for ln in (SQL_DIR / f"{name}.sql").read_text().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def compose(name: str) -> str:
    """The statement of ``name`` with the derived tables it reads defined inline."""
    body = _body(name)
    used = [d for d in DERIVED if d != name and re.search(rf"\b{d}\b", body)]
    if not used:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in used)
    if re.match(r"(?is)^with\b", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL text, for every job that has one."""
    return {p.stem: compose(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
