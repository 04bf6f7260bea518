"""Token-sort similarity of two keys.

score(a, b) = 200 * LCS(a', b') / (len(a') + len(b')), where a' and b' have
their space-separated words sorted in code-point order and LCS is the longest
common subsequence in characters. Two empty strings score 100.

The LCS runs bit-parallel (one big-integer update per character of the
second string), inside an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def sorted_tokens(col) -> Column:
    """Words of a single-spaced key sorted in code-point order, rejoined."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_join(F.array_sort(F.filter(F.split(c, " "), lambda w: w != "")), " ")


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def sorted_score(a: str, b: str) -> float:
    """Similarity of two already token-sorted strings, 0 to 100."""
    total = len(a) + len(b)
    if total == 0:
        return 100.0
    return 200.0 * lcs_length(a, b) / total


def token_sort_score(a: str, b: str) -> float:
    """Similarity of two keys after sorting their words."""
    return sorted_score(" ".join(sorted(a.split())), " ".join(sorted(b.split())))


@F.pandas_udf(DoubleType())
def sorted_score_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column form of :func:`sorted_score`; null when either side is null."""
    return pd.Series([None if (x is None or y is None) else sorted_score(x, y)
                      for x, y in zip(a, b)], dtype="float64")
