"""Money helpers: amounts are stored in minor units (1/100)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAJOR = "decimal(20,4)"


def major_units(col: Column | str) -> Column:
    """Minor units to major units, exactly, as ``decimal(20,4)``."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("decimal(20,0)") / F.lit(100).cast("decimal(20,0)")).cast(MAJOR)

