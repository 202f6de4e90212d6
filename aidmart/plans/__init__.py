"""Query plans: reports, quality audits, loads, history and checks, as DataFrame functions.

Some plans have a reference SQL text beside their code (``<name>.sql``), written for
DuckDB over the same tables; the test suite compares each plan with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of plan ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all plans that have a reference SQL text."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
