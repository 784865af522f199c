"""Ready-made jobs over the scoring tables, each a function ``(spark, folder) -> DataFrame``.

Many jobs have a plain-SQL statement of what they return in a ``<name>.sql`` file beside
their module. The statements use standard analytic SQL over the tables registered as views
under their own names, and serve as an independent check of the distributed jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of every stored SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
