"""The loads of a source that a stored table has taken in, by load stamp.

Stored tables read only loads newer than the last one they applied. Rows may
still arrive under an older stamp; the sizes of the applied loads tell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LateRows(RuntimeError):
    """Rows came in under applied load stamps, and the source no longer holds all applied loads."""


def load_sizes(rows: DataFrame, stamp: str) -> dict[str, int]:
    """Rows by load stamp ('' if it is NULL); a source has one load a night, so few reach the driver."""
    sizes = rows.groupBy(F.col(stamp).alias("stamp")).agg(F.count(F.lit(1)).alias("rows")).collect()
    return {"" if r["stamp"] is None else r["stamp"].isoformat(sep=" "): r["rows"] for r in sizes}


def must_rebuild(found: dict[str, int], meta: dict) -> bool:
    """Whether an applied load has grown, so that the table has to be built anew from all loads.

    ``meta`` holds the table's ``applied_through`` stamp and the sizes of its
    ``loads`` when they were applied.
    """
    through, applied = meta.get("applied_through"), meta.get("loads", {})
    grown = sorted(s for s, n in found.items() if through is not None and s <= through and n > applied.get(s, 0))
    if grown and any(found.get(s, 0) < n for s, n in applied.items()):
        raise LateRows(f"late rows in loads {', '.join(grown)}, but earlier loads are gone from the source")
    return bool(grown)
