"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file reads the input tables as views named after them.
The shared conformance of both listing sources (``catalog.sql``) is
prefixed as common table expressions, so a job's file may use
``archive_catalog``, ``snapshot_catalog``, ``catalog``, ``major_word`` and
``major_substring`` directly.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "catalog.sql")


def with_catalog(body: str) -> str:
    """``body`` (a SELECT, or further expressions then a SELECT) after the shared catalog expressions."""
    body = body.strip().rstrip(";")
    common = _text("catalog").strip().rstrip(";")
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH {common}{joiner}{body}"


def reference_sql(name: str) -> str:
    """Full statement for job ``name``: shared catalog expressions, then the job's own."""
    return with_catalog(_text(name))
