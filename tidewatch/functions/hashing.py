"""A portable, seeded hash for sampling and splits that does not depend on partitioning.

``h(x)`` is the first 15 hex digits of the MD5 of the UTF-8 text of ``x`` (optionally followed by
``:seed``), read as a non-negative BIGINT. Any SQL engine with MD5 gives the same number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def portable_hash(c: Column | str, seed: int | None = None) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("string")
    if seed is not None:
        text = F.concat(text, F.lit(f":{seed}"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
