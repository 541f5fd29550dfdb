"""Reference SQL for the jobs, written independently in DuckDB's dialect.

Each ``<job>.sql`` file beside a domain's code states what that job returns,
over the raw tables registered as views under their own names. A file may
include another job's statement as a subquery with ``{{other_job}}``; the
loader expands includes recursively. Tests run these statements in DuckDB and
compare the results with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

DOMAINS = ("vigil.plans.aviation", "vigil.plans.retail", "vigil.plans.communities",
           "vigil.plans.census")

# Jobs whose result equals another job's statement.
SAME_AS = {"flight_quality_stream": "flight_quality_flags"}

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _raw_statements() -> dict[str, str]:
    out = {}
    for pkg in DOMAINS:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"include cycle: {' -> '.join(seen + (name,))}")
    text = raw[name]
    return _INCLUDE.sub(lambda m: "\n" + _expand(m.group(1), raw, seen + (name,)) + "\n", text)


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    raw = _raw_statements()
    out = {name: _expand(name, raw) for name in raw}
    for alias, target in SAME_AS.items():
        out[alias] = out[target]
    return dict(sorted(out.items()))
