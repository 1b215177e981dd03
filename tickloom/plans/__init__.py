"""Whole jobs: each takes a Spark session and the folder holding the tables."""

from importlib import resources


_SQL_PACKAGES = ("tickloom.plans", "tickloom.streaming")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, kept beside the job as ``<name>.sql``.

    The SQL runs over the stored tables registered as views under their own
    names; tests compare each job with it.
    """
    for pkg in _SQL_PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text(encoding="utf-8")
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(
        p.name[:-4] for pkg in _SQL_PACKAGES for p in resources.files(pkg).iterdir() if p.name.endswith(".sql")
    )
