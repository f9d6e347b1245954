"""Reference SQL for the jobs, as DuckDB queries over the input tables.

Each ``plans/sql/<name>.sql`` states independently, in plain SQL, what the job
of the same name returns for its standard settings; ``plans/sql/parts`` holds
shared sub-queries. A file may embed another query as ``{{name}}`` (``rollup``
is the weekly rollup). Tests run both and compare the results.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")
_ALIASES = {"rollup": "weekly_rollup"}


def _raw() -> dict[str, str]:
    files = list(SQL_DIR.glob("*.sql")) + list((SQL_DIR / "parts").glob("*.sql"))
    return {f.stem: f.read_text() for f in files}


def _strip(sql: str) -> str:
    lines = [line for line in sql.strip().splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def resolve(name: str, raw: dict[str, str] | None = None, seen: tuple[str, ...] = ()) -> str:
    raw = raw or _raw()
    name = _ALIASES.get(name, name)
    if name in seen:
        raise ValueError(f"cyclic SQL reference through {name}")
    text = _strip(raw[name])
    return _PLACEHOLDER.sub(lambda m: resolve(m.group(1), raw, seen + (name,)), text)


def all_sql() -> dict[str, str]:
    """Query name to complete SQL text, for every top-level file."""
    raw = _raw()
    return {f.stem: resolve(f.stem, raw) for f in sorted(SQL_DIR.glob("*.sql"))}
