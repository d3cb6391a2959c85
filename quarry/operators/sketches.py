"""Approximate aggregates: distinct counts, quantiles, heavy hitters and sampling.

Distinct counts and quantiles use Spark's HyperLogLog++ and Greenwald-Khanna
aggregates, which merge partial sketches map-side. Heavy hitters use
Misra-Gries summaries: each input partition summarises its own tokens into at
most ``m`` counters, and only those summaries are shuffled, so the exchange is
``m`` rows per partition however many distinct words the text holds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import ship_package


def approx_distinct_per_month(df: DataFrame, date_col: str, value_col: str, rsd: float = 0.01) -> DataFrame:
    """``month`` (first day) and ``approx_<value>`` distinct non-null values per month."""
    rows = df.where(F.col(date_col).isNotNull() & F.col(value_col).isNotNull())
    return rows.groupBy(F.trunc(date_col, "month").alias("month")).agg(
        F.approx_count_distinct(value_col, rsd).alias("approx")
    )


def approx_quantiles(
    df: DataFrame, group: str, value: str, qs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """``group``, ``q``, ``value``: approximate quantiles of ``value`` per group.

    Each answer is a value present in the group whose rank is within
    ``1 / accuracy`` of the group size of the exact rank.
    """
    qs = list(qs)
    agg = df.groupBy(group).agg(
        F.percentile_approx(value, F.array(*[F.lit(q) for q in qs]), accuracy).alias("__quarry_qv")
    )
    return agg.select(
        group,
        F.posexplode("__quarry_qv").alias("__quarry_i", value),
    ).select(
        group,
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("__quarry_i") + 1).alias("q"),
        value,
    )


_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType(), True), T.StructField("count", T.LongType(), False)]
)


def _misra_gries(counts: pd.Series, m: int) -> pd.Series:
    """Misra-Gries summary of exact counts: at most ``m`` counters, each low by at most the (m+1)-th count."""
    if len(counts) <= m:
        return counts
    top = counts.nlargest(m + 1)
    floor = int(top.iloc[-1])
    kept = top.iloc[:m] - floor
    return kept[kept > 0]


def approx_top_words(lines: DataFrame, line_col: str, k: int = 100, epsilon: float = 0.001) -> DataFrame:
    """``word``, ``est_count`` for about the ``k`` most frequent space-separated tokens.

    Tokens follow :func:`quarry.functions.text.split_spaces`. Each partition
    keeps ``m = ceil(2 / epsilon)`` Misra-Gries counters, so every estimate is
    below the true count by at most ``N / (m + 1) <= epsilon * N / 2`` for ``N``
    tokens in all; summing the partition summaries keeps that bound.
    """
    ship_package(lines.sparkSession)
    m = math.ceil(2.0 / epsilon)

    def summarise(batches):
        totals: pd.Series | None = None
        for pdf in batches:
            text = pdf[line_col].dropna()
            if text.empty:
                continue
            words = text.str.split(" ", regex=False).explode()
            counts = words.value_counts(sort=False)
            totals = counts if totals is None else totals.add(counts, fill_value=0)
            if len(totals) > 8 * m:
                totals = _misra_gries(totals, m)
        if totals is None or totals.empty:
            return
        summary = _misra_gries(totals.astype("int64"), m)
        yield pd.DataFrame({"word": summary.index.astype(object), "count": summary.values.astype("int64")})

    summaries = lines.select(line_col).mapInPandas(summarise, _SUMMARY_SCHEMA)
    merged = summaries.groupBy("word").agg(F.sum("count").alias("est_count"))
    return merged.orderBy(F.col("est_count").desc(), F.col("word").asc()).limit(k)
