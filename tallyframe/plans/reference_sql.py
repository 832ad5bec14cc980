"""DuckDB SQL stating what each job returns, used to check the jobs.

Each ``sql/<job>.sql`` file holds the query of one job over tables
registered under their stored names. A first line ``-- uses: a, b`` pulls
in shared table expressions from ``sql/shared/<a>.sql`` (the landed-line
parse, the current sales rows, the typed calls...), which are written once
and prepended as a ``WITH`` list. A body may add its own expressions, either
after the shared ones (starting with a comma) or alone.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _assemble(text: str) -> str:
    lines = text.strip().splitlines()
    shared: list[str] = []
    if lines and lines[0].startswith("-- uses:"):
        names = [n.strip() for n in lines[0].split(":", 1)[1].split(",") if n.strip()]
        shared = [(SQL_DIR / "shared" / f"{n}.sql").read_text().strip() for n in names]
        lines = lines[1:]
    body = "\n".join(lines).strip()
    if body.startswith(","):
        return "WITH " + ",\n".join(shared) + "\n" + body
    if body.upper().startswith("SELECT"):
        return ("WITH " + ",\n".join(shared) + "\n" if shared else "") + body
    return "WITH " + "".join(s + ",\n" for s in shared) + body


def job_sql(name: str) -> str:
    """The assembled SQL of job ``name``."""
    return _assemble((SQL_DIR / f"{name}.sql").read_text())


def reference_sql() -> dict[str, str]:
    """Assembled SQL of every job that has a SQL statement of its result."""
    return {p.stem: job_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
