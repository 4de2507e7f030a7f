"""Distinct counts and frequent values for reports at scale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values holding at least ``min_share`` of all rows (nulls count in the total only)."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).persist()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("t")).first()["t"]
    shares = counts.select(column, (F.col("n") / F.lit(max(int(total), 1))).alias("share"))
    return shares.where(F.col(column).isNotNull() & (F.col("share") >= F.lit(min_share)))


def approx_distincts(sources: list[tuple[DataFrame, dict[str, Column]]], exact_below: int = 1000,
                     rsd: float = 0.01) -> DataFrame:
    """Estimated distinct count per measure; measures under ``exact_below`` are counted exactly.

    ``sources`` pairs a DataFrame with the measures (name → value column) read
    from it. Each DataFrame gets one sketch pass (HyperLogLog++, relative
    error ``rsd``) covering all its measures; only measures whose estimate is
    small get a second, exact pass, which is cheap because their distinct
    values are few.
    """
    rows = []
    spark = sources[0][0].sparkSession
    for df, measures in sources:
        sketch = df.agg(*[F.approx_count_distinct(c, rsd).alias(n) for n, c in measures.items()]).first()
        small = {n: c for n, c in measures.items() if sketch[n] < 2 * exact_below}
        exact = df.agg(*[F.count_distinct(c).alias(n) for n, c in small.items()]).first() if small else {}
        rows += [(n, float(exact[n] if n in small else sketch[n])) for n in measures]
    return spark.createDataFrame(rows, "measure string, estimate double")
