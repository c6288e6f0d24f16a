"""SQL statements (DuckDB dialect) stating what several jobs return.

The ``sql/`` folder beside this module holds one statement per job, named for
what it computes, over the exported tables registered as views under their
own names.  Tests run a job and its statement over the same tables and
compare the rows.  A statement may include another with ``{{name}}``; an
include may rename tables it reads, as in
``{{staged_history raw_listings=pending_raw}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{\s*([a-z_0-9]+)((?:\s+[a-z_0-9]+=[a-z_0-9]+)*)\s*\}\}")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    """The statement ``name`` with its includes expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()

    def expand(m: re.Match) -> str:
        inner = load(m.group(1))
        for pair in m.group(2).split():
            old, new = pair.split("=")
            inner = re.sub(rf"\b{old}\b", new, inner)
        return inner

    return _INCLUDE.sub(expand, text)
