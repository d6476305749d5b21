"""Reference SQL (DuckDB dialect) stating what each job returns.

Each file computes one job's result from the tables registered as views
under their own names, with the job's default parameters. Tests run them in
DuckDB and compare with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
