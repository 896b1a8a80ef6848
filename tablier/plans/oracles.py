"""Reference SQL that states what some jobs return, for checks on a second engine.

Each ``<job>.sql`` file beside the pipeline modules is standard SQL over the
input tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files("tablier.plans").iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files("tablier.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
