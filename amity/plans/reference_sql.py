"""DuckDB SQL stating what each query returns, for tests of the Spark plans.

Each ``sql/<query>.sql`` file continues the common table expressions of
``sql/cleaned_inputs.sql`` (the cleaning rules), and runs over the raw
tables registered as views named ``friend_lines``, ``profile_lines`` and
``pair_requests``.  The SQL computes mutual friends by joining edges rather
than intersecting lists, so it checks the Spark plans independently.
"""

from __future__ import annotations

from importlib import resources

BASE = "cleaned_inputs"


def _read(name: str) -> str:
    return resources.files("amity.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("amity.plans").joinpath("sql")
    names = [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != BASE)


def compose(body: str) -> str:
    """``body`` (more CTEs starting with a comma, then a SELECT) after the
    cleaned-input CTEs."""
    base = "\n".join(line for line in _read(BASE).splitlines() if not line.startswith("--"))
    return base.rstrip() + "\n" + body


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for query ``name``."""
    return compose("\n".join(line for line in _read(name).splitlines() if not line.startswith("--")))
