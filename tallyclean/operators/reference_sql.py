"""Reference SQL (DuckDB dialect) stating what several queries return, used to test them.

Each query's SQL lives beside the code that computes it, as ``<query>.sql`` somewhere in
this package, and reads the input tables by name. SQL over the clean table refers to ``clean_order_lines``; ``reference_sql``
inlines that query as a common table expression.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent.parent
_CLEAN = "clean_order_lines"


def _files() -> dict[str, Path]:
    return {p.stem: p for p in _PACKAGE.rglob("*.sql")}


def available() -> list[str]:
    return sorted(_files())


def _body(name: str) -> str:
    lines = _files()[name].read_text(encoding="utf-8").splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The complete SQL text of query ``name``."""
    body = _body(name)
    if name == _CLEAN or _CLEAN not in body:
        return body
    clean = f"{_CLEAN} AS (\n{_body(_CLEAN)}\n)"
    if body[:4].upper() == "WITH":
        return f"WITH {clean},\n{body[4:].lstrip()}"
    return f"WITH {clean}\n{body}"
