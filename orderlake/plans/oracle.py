"""Reference SQL for the jobs whose results plain SQL can state.

Each ``sql/<job>.sql`` file computes, in DuckDB over the input tables
registered as views under their names, what the job of the same name
returns.  The tests run both and compare them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """SQL text by job name, for every job that has reference SQL."""
    folder = resources.files("orderlake.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
