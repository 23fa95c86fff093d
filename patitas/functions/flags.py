"""Yes/no flags typed by hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of yes and no accepted for membership and microchip flags, after
# trimming and upper-casing. Anything else, "SÍ" included, is unknown (NULL).
TRUE_WORDS = ["SI", "YES", "1", "TRUE", "T", "Y"]
FALSE_WORDS = ["NO", "0", "FALSE", "F", "N"]

# Spellings of an active site after trimming and lower-casing; anything else,
# "yes" and NULL included, is inactive.
ACTIVE_WORDS = ["true", "sí", "si", "t", "1"]


def parse_boolean(c: Column) -> Column:
    """Three-valued flag: true, false or NULL when not recognised."""
    u = F.upper(F.trim(c))
    return F.when(u.isin(TRUE_WORDS), F.lit(True)).when(u.isin(FALSE_WORDS), F.lit(False))


def parse_active_flag(c: Column) -> Column:
    """Two-valued flag: true only for an accepted spelling."""
    return F.coalesce(F.lower(F.trim(c)).isin(ACTIVE_WORDS), F.lit(False))
