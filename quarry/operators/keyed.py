"""Keyed aggregation: word counts, totals per key, counts, top-n and custom folds.

Every aggregate here is a ``groupBy().agg()`` of built-in functions, so Spark
combines rows map-side before the shuffle: a key that holds a large share of
the rows costs one partial row per input partition, not one task full of rows.
Rankings are numbered with :mod:`quarry.operators.ranking`, never with an
unpartitioned window.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import split_spaces
from quarry.operators.ranking import with_global_position, with_group_position
from quarry.session import ship_package


def tokens(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """One row per token: ``id_col``, ``position`` (0-based) and ``token``."""
    return lines.select(
        F.col(id_col),
        F.posexplode(split_spaces(line_col)).alias("position", "token"),
    )


def expand_groups(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], function: Callable[[list[Row]], Iterable[tuple]], schema: str
) -> DataFrame:
    """The rows of ``schema`` that a caller's one-to-many ``function`` makes of each group's rows, given in order.

    A group is held in memory by one task, so its size should have a bound.
    """

    class Expand:
        def __init__(self) -> None:
            self.rows: list[Row] = []

        def eval(self, row: Row) -> None:
            self.rows.append(row)

        def terminate(self) -> Iterator[tuple]:
            yield from function(self.rows)

    return F.udtf(Expand, returnType=schema)(rows.asTable().partitionBy(*group).orderBy(*order))


def following_words(lines: list[Row]) -> Iterator[tuple[str, str]]:
    """Each word of consecutive lines with the next one, across line ends too. Single spaces part words."""
    before = None
    for row in lines:
        for word in row["line"].split(" "):
            if before is not None:
                yield before, word
            before = word


def word_pairs(
    lines: DataFrame, function: Callable[[list[Row]], Iterable[tuple[str, str]]] = following_words, chunk_lines: int = 2000
) -> DataFrame:
    """``word, next_word, n_pairs`` over all files; ``function`` turns lines into pairs.

    A file (``source``) is cut into chunks of ``chunk_lines``, so that one of any
    length is spread over many tasks. Each chunk starts with the last word of the chunk before it.
    """
    known = lines.where(F.col("line").isNotNull()).select("source", "line_id", "line")
    placed = with_group_position(known, ["source"], ["line_id"], "place").withColumn("chunk", F.floor(F.col("place") / chunk_lines))
    ends = placed.where(F.col("place") % chunk_lines == chunk_lines - 1)
    carried = ends.withColumns({"chunk": F.col("chunk") + 1, "line": F.element_at(split_spaces("line"), -1)})
    pairs = expand_groups(placed.unionByName(carried), ["source", "chunk"], ["place"], function, "word string, next_word string")
    return pairs.groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("n_pairs"))


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word``, ``count``: occurrences of each space-separated token."""
    words = lines.select(F.explode(split_spaces(line_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def rank_by(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add a unique, contiguous 1-based ``name`` in the total order ``order``."""
    ranked = with_global_position(df, order, "__quarry_pos")
    return ranked.withColumn(name, (F.col("__quarry_pos") + 1).cast("int")).drop("__quarry_pos")


def word_count_ranked(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Word counts ranked by count descending, then word by code point."""
    counts = word_counts(lines, line_col)
    return rank_by(counts, [F.col("count").desc(), F.col("word").asc()]).select("word", "count", "rank")


def key_totals(df: DataFrame, key: str, value: str, total: str = "total") -> DataFrame:
    """Sum of ``value`` per ``key`` in 64 bits; a null key is a group of its own."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias(total))


def ranked_totals(df: DataFrame, key: str, value: str, total: str = "total", rank: str = "rank") -> DataFrame:
    """Totals per key, ranked by total descending, then key ascending with null last."""
    totals = key_totals(df, key, value, total)
    return rank_by(totals, [F.col(total).desc(), F.col(key).asc_nulls_last()], rank).select(key, total, rank)


def key_sum_count_mean(
    df: DataFrame, key: str, value: str, names: tuple[str, str, str] = ("total", "n", "mean")
) -> DataFrame:
    """Sum, row count and mean (sum / rows, a double) per key."""
    total, n, mean = names
    agg = df.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias(total), F.count(F.lit(1)).alias(n))
    return agg.withColumn(mean, F.col(total).cast("double") / F.col(n).cast("double"))


def count_by(df: DataFrame, key: str, name: str = "n_rows") -> DataFrame:
    """Rows per raw value of ``key``; the value is used exactly as stored."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_and_sum(df: DataFrame, value: str, names: tuple[str, str] = ("n_rows", "total")) -> DataFrame:
    """One row: row count and 64-bit sum of ``value`` (null for no rows)."""
    return df.agg(F.count(F.lit(1)).alias(names[0]), F.sum(F.col(value).cast("long")).alias(names[1]))


def top_n(df: DataFrame, n: int, order: Sequence[Column], columns: Sequence[str], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    at most ``n`` rows per partition, so only ``n`` rows ever meet in one
    place; numbering those ``n`` rows needs no further care.
    """
    head = df.select(*columns).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank, F.row_number().over(w))


def top_n_per_group(
    df: DataFrame, group: str, n: int, order: Sequence[Column], rank: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with ``rank`` 1..n.

    The filter on ``row_number`` lets Spark add a partial per-group limit before
    the shuffle, so a hot group sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def row_counts(tables: Mapping[str, DataFrame], label: str = "label", name: str = "cnt") -> DataFrame:
    """One row per label with the row count of its table."""
    parts = [df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(lbl).alias(label), name) for lbl, df in tables.items()]
    return functools.reduce(DataFrame.unionByName, parts)


# Most keys a map-side fold holds before handing its partial results on.
FOLD_MAX_KEYS = 100_000


def fold_by_key(
    df: DataFrame,
    key: str,
    value: str,
    fn: Callable[[object, object], object],
    value_type: T.DataType,
    name: str = "folded",
    max_keys: int = FOLD_MAX_KEYS,
) -> DataFrame:
    """Fold the non-null ``value`` of each ``key`` with an associative, commutative ``fn``.

    Works like ``reduceByKey``. Each input partition first folds its own rows
    per key in pandas (the map-side combine), holding at most ``max_keys``
    running values and passing them on when full, so the shuffle carries about
    one row per key and partition. The partial results are then hashed on the
    key and sorted, and each partition folds them key by key, holding one key
    at a time (the sort spills to disk when needed). A hot key therefore
    reaches the final step as a handful of rows per input partition. Keys whose
    values are all null give a null result.
    """
    ship_package(df.sparkSession)
    key_type = df.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type, True), T.StructField(name, value_type, True)])

    def combine(a, b):
        if a is None:
            return b
        return a if b is None else fn(a, b)

    def frame(keys: list, values: list) -> pd.DataFrame:
        return pd.DataFrame({key: pd.Series(keys, dtype=object), name: pd.Series(values, dtype=object)})

    def partial(batches):
        acc: dict = {}
        for pdf in batches:
            for k, series in pdf.groupby(key, dropna=False, sort=False)[value]:
                k = None if pd.isna(k) else k
                values = series.dropna().tolist()
                folded = functools.reduce(fn, values) if values else None
                acc[k] = combine(acc.get(k), folded)
            if len(acc) >= max_keys:
                yield frame(list(acc.keys()), list(acc.values()))
                acc = {}
        if acc:
            yield frame(list(acc.keys()), list(acc.values()))

    def final(batches):
        keys, values = [], []
        current, value_now, started = None, None, False
        for pdf in batches:
            for k, v in zip(pdf[key], pdf[name], strict=True):
                k = None if pd.isna(k) else k
                v = None if v is None or (isinstance(v, float) and pd.isna(v)) else v
                if started and k == current:
                    value_now = combine(value_now, v)
                    continue
                if started:
                    keys.append(current)
                    values.append(value_now)
                current, value_now, started = k, v, True
            if len(keys) >= 10_000:
                yield frame(keys, values)
                keys, values = [], []
        if started:
            keys.append(current)
            values.append(value_now)
        if keys:
            yield frame(keys, values)

    # Null values are left out and null keys folded apart before pandas sees them, so integer
    # columns stay int64 (pandas would turn them into float64 and lose precision above 2**53);
    # keys whose values are all null are added back by a built-in aggregate.
    values_only = df.select(key, value).where(F.col(value).isNotNull())

    def fold(rows: DataFrame) -> DataFrame:
        partials = rows.mapInPandas(partial, schema)
        return partials.repartition(key).sortWithinPartitions(key).mapInPandas(final, schema)

    folded = fold(values_only.where(F.col(key).isNotNull())).unionByName(fold(values_only.where(F.col(key).isNull())))
    null_only = (
        df.groupBy(key)
        .agg(F.count(value).alias("__quarry_n"))
        .where(F.col("__quarry_n") == 0)
        .select(key, F.lit(None).cast(value_type).alias(name))
    )
    return folded.unionByName(null_only)
