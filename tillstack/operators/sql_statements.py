"""Plain SQL statements of what the deterministic jobs compute, for cross-checking.

Each ``<name>.sql`` file beside the code it checks (here, or beside the source readers in
``tillstack.sources``) states one job's result over the input tables
``invoice_lines``, ``invoice_feed`` and ``user_rollup`` in the DuckDB dialect, written
independently of the DataFrame code.  Files may use the named steps of
``sales_detail_steps.sql`` (raw_dedup, flagged, valid, sales_detail, daily, users,
monthly); :func:`statement` puts those steps in front.
"""

from __future__ import annotations

from importlib import resources

STEPS_FILE = "sales_detail_steps.sql"
PACKAGES = ("tillstack.operators", "tillstack.sources")


def _files() -> dict[str, object]:
    found = {}
    for package in PACKAGES:
        for p in resources.files(package).iterdir():
            if p.name.endswith(".sql"):
                found[p.name] = p
    return found


def _read(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(n[: -len(".sql")] for n in _files() if n != STEPS_FILE)


def statement(name: str) -> str:
    """The complete SQL statement of job ``name``."""
    return with_steps(_read(f"{name}.sql"))


def with_steps(statement: str) -> str:
    """Put the named sales-detail steps in front of a statement that uses them."""
    steps = _read(STEPS_FILE)
    body = "\n".join(line for line in statement.splitlines() if not line.startswith("--")).strip()
    if body[:4].upper() == "WITH":
        return f"WITH {steps.strip()},\n{body[4:].lstrip()}"
    return f"WITH {steps.strip()}\n{body}"
