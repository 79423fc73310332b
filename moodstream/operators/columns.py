"""Names for columns that an operator adds for its own use."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns of ``rows``."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
