"""Reproducible uniform draws keyed by text, independent of partitioning.

u = (integer value of the first 13 hex digits of md5(text)) / 2^52, a double
in [0, 1). The key text is 'seed:column:key...' so every column of every row
has its own draw and the same inputs always give the same table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2**52)


def uniform(seed: int, name: str, *keys: Column) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(name), *[k.cast("string") for k in keys])
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("bigint").cast("double") / F.lit(_TWO_52)
