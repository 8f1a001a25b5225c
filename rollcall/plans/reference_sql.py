"""Reference SQL of the census jobs, for checking them against another engine.

Each job with an exactly stated result has ``sql/<job>.sql`` beside this
module, written in DuckDB's dialect over views named after the census
tables (``profile1``, ``facility``, ``teacher``, ``enroll1``,
``state_anemia``). The shared definitions in ``sql/census_facts.sql`` (the
cleaned tables and both facts, stated the plain way: each year aggregated
on its own, then the years outer-joined) are prepended as common
table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "census_facts"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)


def reference_sql(name: str) -> str:
    """The complete reference query of job ``name``."""
    shared = _strip_comments((SQL_DIR / f"{SHARED}.sql").read_text())
    body = _strip_comments((SQL_DIR / f"{name}.sql").read_text())
    if body[:4].upper() == "WITH":
        return f"WITH {shared},\n{body[4:].lstrip()}"
    return f"WITH {shared}\n{body}"
