"""Named catalog queries.

Each public ``*_query`` function takes a Spark session and the folder holding
the catalog's Parquet tables and returns a DataFrame.  Beside the code, the
``sql`` folder holds DuckDB SQL stating what many of these queries return; the
tests run both and compare.
"""

from importlib import resources

_SQL = resources.files("larder.plans").joinpath("sql")


def _read(name: str) -> str:
    return _SQL.joinpath(f"{name}.sql").read_text().strip()


def reference_sql(name: str) -> str:
    """Standalone DuckDB SQL for query ``name`` over views named like the tables."""
    return composed_sql(_read(name))


def composed_sql(text: str) -> str:
    """SQL text with the shared fragments that it names.

    It may start with ``-- uses: a b``; the shared fragments ``_a.sql`` and
    ``_b.sql`` are then prepended as common table expressions, in that order.
    """
    lines = text.splitlines()
    if not lines or not lines[0].startswith("-- uses:"):
        return text
    fragments = [_read(f"_{f}") for f in lines[0][len("-- uses:"):].split()]
    body = "\n".join(lines[1:]).strip()
    head = "WITH "
    if body[:4].upper() == "WITH":
        body = body[4:].lstrip()
        if body[:9].upper() == "RECURSIVE":
            head, body = "WITH RECURSIVE ", body[9:].lstrip()
        return head + ",\n".join(fragments) + ",\n" + body
    return head + ",\n".join(fragments) + "\n" + body


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in _SQL.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_")
    )
