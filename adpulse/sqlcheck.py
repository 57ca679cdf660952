"""Independent SQL statements of what queries return, kept beside the operators.

Each ``operators/sql/<query>.sql`` states one query's result in plain SQL over
the raw tables (registered under their names). Tests run the statement in an
embedded engine and compare it with the Spark job's rows.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Query name -> SQL text, for every statement shipped with the package."""
    folder = resources.files("adpulse.operators").joinpath("sql")
    return {
        entry.name[:-4]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
