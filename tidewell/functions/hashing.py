"""Repeatable pseudo-randomness from keys.

``rand()`` and ``randomSplit`` depend on partitioning, so a rerun on another
cluster size draws differently. Hashing a seed and a key does not: the first
eight hex digits of ``md5(seed:key)`` read as an unsigned 32-bit integer.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_u32(*parts) -> Column:
    """Unsigned 32-bit integer from the first 8 hex digits of md5 of ':'-joined parts.

    Parts are strings (literals) or Columns; both are cast to string.
    """
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    digest = F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def md5_unit(*parts) -> Column:
    """Uniform in [0, 1): md5_u32(...) / 2^32."""
    return md5_u32(*parts) / F.lit(4294967296.0)


def md5_text_u32(text: Column) -> Column:
    """md5 of an already-built string column, first 8 hex digits, unsigned."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hashed_normal(*parts) -> Column:
    """Standard normal draw from two hashed uniforms (Box-Muller)."""
    u1 = (md5_u32(*parts, "u1") + F.lit(0.5)) / F.lit(4294967296.0)
    u2 = md5_unit(*parts, "u2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
