"""Plain SQL statements of what several jobs return, for checking them with another engine.

Each `.sql` file in the package states one result over the raw tables
(registered as views under their table names). A file may start with
`-- needs: a, b` to build on other files; `expected_sql(name)` returns one
self-contained statement with those files as common table expressions.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_NEEDS = re.compile(r"^--\s*needs:\s*(.*)$", re.MULTILINE)


@lru_cache(maxsize=1)
def _files() -> dict[str, str]:
    found = {}
    for folder, _, names in os.walk(_PACKAGE_DIR):
        for n in names:
            if n.endswith(".sql"):
                with open(os.path.join(folder, n), encoding="utf-8") as fh:
                    found[n[:-4]] = fh.read()
    return found


def _needs(text: str) -> list[str]:
    m = _NEEDS.search(text)
    return [p.strip() for p in m.group(1).split(",") if p.strip()] if m else []


def _order(name: str, files: dict[str, str], seen: list[str], stack: tuple = ()) -> None:
    if name in seen:
        return
    if name in stack:
        raise ValueError(f"circular SQL dependency at {name}")
    for dep in _needs(files[name]):
        _order(dep, files, seen, stack + (name,))
    seen.append(name)


def _body(text: str) -> str:
    lines = [ln for ln in text.strip().splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def expected_sql(name: str) -> str:
    """A self-contained statement for `name`, with its dependencies inlined as CTEs."""
    files = _files()
    order: list[str] = []
    _order(name, files, order)
    ctes = [f"{n} AS (\n{_body(files[n])}\n)" for n in order[:-1]]
    final = _body(files[name])
    if not ctes:
        return final
    if final[:4].upper() == "WITH":
        return "WITH " + ",\n".join(ctes) + ",\n" + final[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + final


def available() -> list[str]:
    return sorted(_files())
