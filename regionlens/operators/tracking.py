"""Days on which tracking probably failed or counted twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlens.functions.geography import is_uk

MEASURES = ("sessions", "new_users", "engaged_sessions", "transactions")
# Same weekday, up to so many weeks before and after.
WEEKS = 4
# A median of absolute differences times this estimates a normal spread.
_SPREAD = 1.4826
ODD_SCORE = 5
WHOLE_UK = "UK"


def _median(values: Column) -> Column:
    """Median of an array without nulls, NULL if it is empty."""
    ordered = F.sort_array(values.cast("array<double>"))
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def odd_tracking_days(geo: DataFrame) -> DataFrame:
    """Every date, UK TV region and measure, against the same weekday in nearby weeks.

    ``expected`` is the median of the neighbours, so that one odd week does not
    move it, and ``score`` the distance from it in typical spreads.  ``UK``
    stands for all regions together.  Dates without rows count as 0, from the
    first to the last date of ``geo``.
    """
    first, last = geo.agg(F.min("date"), F.max("date")).first()
    places = F.explode(F.array("tv_region", F.lit(WHOLE_UK)))
    found = geo.where(is_uk("tv_region")).select("date", places.alias("tv_region"), *MEASURES)
    sums = [F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in MEASURES]
    daily = found.groupBy("date", "tv_region").agg(*sums)
    every = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    calendar = daily.select("tv_region").distinct().select(every.alias("date"), "tv_region", *[F.lit(0).alias(name) for name in MEASURES])
    series = daily.union(calendar).groupBy("date", "tv_region").agg(*sums)
    by_day = Window.partitionBy("tv_region").orderBy("date")
    near = lambda name: F.array_compact(F.array(*[F.lag(name, 7 * week).over(by_day) for week in range(-WEEKS, WEEKS + 1) if week]))
    series = series.withColumns({f"near_{name}": near(name) for name in MEASURES})
    measured = F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(name).alias("value"), F.col(f"near_{name}").alias("near")) for name in MEASURES
    ]))
    rows = series.select("date", "tv_region", measured.alias("m")).select("date", "tv_region", "m.*")
    rows = rows.withColumn("expected", _median(F.col("near")))
    apart = _median(F.transform("near", lambda value: F.abs(value - F.col("expected"))))
    spread = F.greatest(_SPREAD * apart, F.sqrt("expected"), F.lit(1.0))
    score = F.when(F.col("expected").isNotNull(), (F.col("value") - F.col("expected")) / spread)
    return rows.select("date", "tv_region", "measure", "value", "expected", score.alias("score")).withColumn(
        "odd", F.coalesce(F.abs("score") >= ODD_SCORE, F.lit(False))
    )
