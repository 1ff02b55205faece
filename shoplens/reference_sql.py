"""DuckDB reference SQL for the reports, used to check the Spark jobs.

Each report's SQL lives in a ``.sql`` file beside its code, named after the
report. Reports over cleaned, member or tiered events share the common
table expressions of ``operators/tiering_chain.sql``, which restate the
cleaning, member filter and RFM tiering in plain SQL; reports over the
message feed share ``streaming/feed_chain.sql``, which restates the payload
validation and deduplication. The SQL reads the input tables as views named
``shop_events``, ``export_lines`` and ``event_feed``.
"""

from __future__ import annotations

from importlib import resources

# Folder of the reports' SQL -> the shared chain of table expressions it builds on.
_FOLDERS = {
    "shoplens.operators": "tiering_chain.sql",
    "shoplens.streaming": "feed_chain.sql",
}


def _read(package: str, name: str) -> str:
    return resources.files(package).joinpath(name).read_text(encoding="utf-8").strip()


def _locate(name: str) -> tuple[str, str]:
    for package, chain in _FOLDERS.items():
        if resources.files(package).joinpath(f"{name}.sql").is_file():
            return package, chain
    raise KeyError(name)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for report ``name``."""
    package, chain_file = _locate(name)
    body = _read(package, f"{name}.sql")
    chain = _read(package, chain_file)
    if body[:5].upper() == "WITH ":
        return f"{chain},\n{body[5:]}"
    return f"{chain}\n{body}"


def reference_names() -> list[str]:
    """Reports that have reference SQL."""
    names = []
    for package, chain in _FOLDERS.items():
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql") and entry.name != chain:
                names.append(entry.name[:-4])
    return sorted(names)


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_names()}
