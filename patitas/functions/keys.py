"""Surrogate keys: deterministic MD5 hashes of natural values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder hashed in place of a NULL value, so that NULL and "" differ and
# keys stay stable across engines that hash the same text.
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str, null_sentinel: str = NULL_SENTINEL) -> Column:
    """Lower-case hex MD5 of the values as text joined by ``-``.

    ``concat_ws`` silently skips NULLs, so each value is replaced by the
    sentinel first: ``surrogate_key(NULL)`` is ``md5('_dbt_utils_surrogate_key_null_')``.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_sentinel))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))


def literal_key(*values: str | None) -> str:
    """The same hash computed on the driver for constant members."""
    import hashlib

    text = "-".join(NULL_SENTINEL if v is None else str(v) for v in values)
    return hashlib.md5(text.encode("utf-8")).hexdigest()
