"""Approximate aggregates with stated error bounds and bounded memory.

* distinct counts: HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard deviation, so a 5% error is a five-sigma event;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) with rank
  error at most N / accuracy;
* heavy hitters: mergeable Misra-Gries summaries, one per task, merged by
  a grouped sum; every count is under-estimated by at most T / (m + 1) for
  T tokens and m counters, whatever the skew of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_COUNTERS = 5_000


def approx_distinct(df: DataFrame, column: str, alias: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: estimated number of distinct values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(alias))


def approx_quantiles(df: DataFrame, column: str, quantiles=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY):
    """``quantile, <column>_estimate`` rows from one quantile summary."""
    qs = list(quantiles)
    summary = df.agg(F.percentile_approx(column, qs, accuracy).alias("_q"))
    return summary.select(
        F.posexplode("_q").alias("_i", f"{column}_estimate")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("quantile"),
        F.col(f"{column}_estimate").cast("bigint").alias(f"{column}_estimate"),
    )


def _misra_gries(counters: int):
    import pandas as pd

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["item"].value_counts()
            summary = summary.add(counts, fill_value=0)
            if len(summary) > counters:
                # Subtract the (m+1)-th largest count: the mergeable
                # Misra-Gries step, error at most T / (m + 1).  Items that
                # tie with it stay at 0 while there is room for them.
                largest = summary.nlargest(counters + 1)
                summary = largest.iloc[:-1] - largest.iloc[-1]
        yield pd.DataFrame({"item": summary.index.astype(object), "estimate": summary.values.astype("int64")})

    return summarize


def heavy_hitters(df: DataFrame, column: str, k: int, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """``item, estimate`` for the ``k`` items with the highest estimated
    counts.  Each task keeps at most ``counters`` counters; the per-task
    summaries (at most ``counters`` rows each) are added up by a grouped
    sum."""
    summaries = df.select(F.col(column).alias("item")).mapInPandas(
        _misra_gries(counters), "item string, estimate long"
    )
    merged = summaries.groupBy("item").agg(F.sum("estimate").alias("estimate"))
    return merged.orderBy(F.desc("estimate"), F.asc("item")).limit(k)
