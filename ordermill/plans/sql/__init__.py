"""DuckDB statements of what the analysis jobs compute, one ``.sql`` file per
job, over the source tables registered as views under their names.  The
tests compare each job with its statement."""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    return {n: load(n) for n in available()}
