"""Plain SQL statements of what several jobs compute, for cross-checking.

Each ``sql/<name>.sql`` states, in portable SQL over the input tables
registered as views under their own names, the result of the job of the
same name. They favour obviousness over speed (a raw file is concatenated
whole, for instance) and serve as an independent check of the Spark plans.
A line ``-- include: <fragment>`` pulls in ``sql/<fragment>.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _expand(text: str) -> str:
    out = []
    for line in text.splitlines():
        if line.strip().startswith("-- include:"):
            out.append(_expand((SQL_DIR / f"{line.split(':', 1)[1].strip()}.sql").read_text()))
        else:
            out.append(line)
    return "\n".join(out)


def statement(name: str) -> str:
    """The SQL statement for job ``name``."""
    return _expand((SQL_DIR / f"{name}.sql").read_text())


def _is_statement(text: str) -> bool:
    """Whole statements start with WITH or SELECT; fragments are CTE lists."""
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return body.lstrip().upper().startswith(("WITH", "SELECT"))


def statements() -> dict[str, str]:
    """Every job with a SQL statement, by job name."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        text = path.read_text()
        if _is_statement(text):
            out[path.stem] = _expand(text)
    return out
