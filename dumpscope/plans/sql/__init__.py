"""The results of some jobs restated as plain SQL (DuckDB dialect) over the delivered tables.

Each ``<job>.sql`` file computes what the job of the same name returns,
written directly from the rules rather than from the Spark code, so the
tests can compare the two.  Jobs that need an XML parser have no SQL form.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """{job name: SQL text} for every restated job."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
