"""Row digests used by type 2 history.

``hash_pk`` is the lower-case hex MD5 of the key values joined by ','.
``hash_diff`` is the same over the attribute values; NULLs are skipped, like
``concat_ws``. Values are rendered to text in one canonical form so the
digest does not depend on the engine: dates as ISO text, integers as digits,
doubles as their exact value at 10 decimal places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .numeric import exact_decimal10


def canonical_text(df: DataFrame, name: str) -> Column:
    """Canonical text of one column, used inside digests."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return exact_decimal10(c).cast("string")
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def md5_joined(cols: Sequence[Column]) -> Column:
    """Lower-case hex MD5 of the non-null values joined by ','."""
    return F.md5(F.concat_ws(",", *cols))


def hash_pk(df: DataFrame, keys: Sequence[str]) -> Column:
    return md5_joined([canonical_text(df, k) for k in keys])


def hash_diff(df: DataFrame, attrs: Sequence[str]) -> Column:
    return md5_joined([canonical_text(df, a) for a in attrs])
