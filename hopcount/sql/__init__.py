"""DuckDB reference SQL for the jobs, used to test them over the same tables.

Each ``<name>.sql`` file is the final query; the shared definitions in
``prelude.sql`` (routing, records rebuilt from object lines, counts, sums) are
prepended as common table expressions.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "prelude.sql")


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for one job."""
    return with_definitions(_read(name).strip())


def with_definitions(body: str) -> str:
    """A query with the shared definitions before it."""
    prelude = "\n".join(line for line in _read("prelude").splitlines() if not line.startswith("--"))
    if body[:4].upper() == "WITH":
        return f"WITH {prelude},\n{body[4:].lstrip()}"
    return f"WITH {prelude}\n{body}"


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in names()}
