"""DuckDB SQL that states what several jobs return, used to test the Spark jobs against.

Each job's SQL lives in a ``.sql`` file named for it beside the module that
implements the job. A file may use another file's query as a subquery by
writing ``{name}``; this loader substitutes those before returning the text.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_PACKAGE.rglob("*.sql"))}


def expand_includes(text: str, _seen: tuple[str, ...] = ()) -> str:
    """``text`` with every ``{name}`` replaced by the parenthesised SQL of ``name``."""

    def expand(m: re.Match) -> str:
        return "(" + sql_text(m.group(1), _seen) + ")"

    return _INCLUDE.sub(expand, text.strip().rstrip(";"))


def sql_text(name: str, _seen: tuple[str, ...] = ()) -> str:
    """The complete SQL of ``name``, with ``{other}`` includes expanded."""
    if name in _seen:
        raise ValueError(f"SQL include cycle: {' -> '.join((*_seen, name))}")
    return expand_includes(_files()[name].read_text(), (*_seen, name))


def oracle_queries() -> dict[str, str]:
    """Every job that has SQL, mapped to its complete DuckDB text. Helper fragments start with ``_``."""
    return {name: sql_text(name) for name in _files() if not name.startswith("_")}
