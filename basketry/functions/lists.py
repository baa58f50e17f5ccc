"""Ranked lists: per-group top-k and their text forms.

Top-k is written as ``row_number() <= k`` over a window. Spark plans that as a
``WindowGroupLimit`` before the shuffle, so a group that holds a large share of
all rows still sends only k rows per map task to its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` numbered 1.. within each ``keys`` group by ``order``, ranks 1..k kept."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def fold_ranked(df: DataFrame, keys: Sequence[str], item: str, rank_col: str = "rank", out: str = "products") -> DataFrame:
    """One row per group with ``item`` values in rank order (NULL items skipped)."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), F.col(item).alias("v"))))
    return df.groupBy(*keys).agg(F.transform(pairs, lambda p: p["v"]).alias(out))


def top_k_lists(df: DataFrame, keys: Sequence[str], item: str, order: Sequence[Column], k: int, out: str = "products") -> DataFrame:
    """Per group, the ``item`` values of ranks 1..k as an array in rank order."""
    return fold_ranked(ranked(df, keys, order, k, "_rank"), keys, item, "_rank", out)


def list_text(arr: Column, quoted: bool = False) -> Column:
    """Render an id list as ``[a,b]`` or, quoted, ``['a','b']``; ids are not escaped.

    An empty list gives ``[]`` and a NULL list stays NULL.
    """
    items = F.transform(arr, lambda x: F.concat(F.lit("'"), x, F.lit("'"))) if quoted else arr
    return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))
