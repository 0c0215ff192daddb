"""Reference SQL (DuckDB dialect) that states what a query returns.

Each ``<name>.sql`` file beside the operator code is an independent statement
of one query over the raw tables registered as views (``web_events``,
``tv_region_map``, ``households``, ``stores``, ``flights``).  Tests run them in
DuckDB and compare with the Spark result.  ``{{other}}`` inlines another file
as a subquery and ``{{param}}`` inserts a parameter value.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")

# Parameters every statement may use, with the values that select everything.
DEFAULTS = {"event_filter": "TRUE", "date_filter": "TRUE"}


def _find(name: str) -> Path:
    hits = sorted(_ROOT.rglob(f"{name}.sql"))
    if not hits:
        raise KeyError(f"no reference SQL named {name!r}")
    return hits[0]


def available() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))


def render(name: str, **params) -> str:
    """The statement ``name`` with parameters and nested statements filled in."""
    values = {**DEFAULTS, **{k: str(v) for k, v in params.items()}}

    def fill(text: str, depth: int) -> str:
        if depth > 10:
            raise RecursionError("reference SQL nests too deeply")

        def sub(match: re.Match) -> str:
            key = match.group(1)
            if key in values:
                return values[key]
            return "(" + fill(_strip(_find(key).read_text()), depth + 1) + ")"

        return _PLACEHOLDER.sub(sub, text)

    return fill(_strip(_find(name).read_text()), 0)


def _strip(text: str) -> str:
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")
