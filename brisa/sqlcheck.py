"""Plain-SQL statements of what some queries return, for cross-checking.

Each ``<name>.sql`` file beside the operator that computes ``name`` is one
SELECT over the input tables as views. A first line ``-- uses: a, b`` names
other statements it reads as if they were tables; they are prepended as
common table expressions, so every statement is self-contained.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@cache
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def _body(name: str) -> tuple[list[str], str]:
    text = _files()[name].read_text(encoding="utf-8").strip()
    uses: list[str] = []
    first, _, rest = text.partition("\n")
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
        text = rest.strip()
    return uses, text.rstrip(";")


def names() -> list[str]:
    return sorted(_files())


def statement(name: str) -> str:
    """The self-contained SELECT for ``name``."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _body(n)[0]:
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _body(name)[1]
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_body(dep)[1]}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
