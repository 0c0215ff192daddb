"""Dashboard reports over the daily rollups.

Reports read only rollup rows (already aggregated per day and place), filter
a period, aggregate again and rank.  "UK" means every TV region except
``Non-UK``; ``UK - Other`` counts.  Revenue sums are exact and rounded to 2
places; ratios use the rounded sums and are NULL on a zero denominator.
Totals across regions use a window over the few aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlens.functions.dates import in_period
from regionlens.functions.dimensions import sized_broadcast
from regionlens.functions.geography import HOME_COUNTRY, NOT_SET, is_uk
from regionlens.functions.metrics import (
    MEASURES,
    MONEY,
    RATIOS,
    check_metric,
    measure_sum,
    metric_from_sums,
    money_sum,
    ratio,
    sums_for,
)
from regionlens.sources.lookup import maybe_broadcast, prepare_region_map

COUNT_MEASURES = ["sessions", "users", "new_users", "engaged_sessions", "transactions"]


def _uk_period(geo: DataFrame, start, end) -> DataFrame:
    return geo.where(in_period("date", start, end) & is_uk("tv_region"))


def _all_measures() -> list:
    aggs = [F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in COUNT_MEASURES]
    aggs.append(F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue"))
    return aggs


def _with_ratios(frame: DataFrame) -> DataFrame:
    for name, (num, den) in RATIOS.items():
        frame = frame.withColumn(name, ratio(F.col(num), F.col(den)))
    return frame


def uk_kpis(geo: DataFrame, start, end) -> DataFrame:
    """Exactly one row of UK totals and ratios for the period (zeros when empty)."""
    return _with_ratios(_uk_period(geo, start, end).agg(*_all_measures()))


def region_metrics(geo: DataFrame, start, end) -> DataFrame:
    """Every measure and ratio per TV region, all regions including Non-UK."""
    rows = geo.where(in_period("date", start, end))
    return _with_ratios(rows.groupBy("tv_region").agg(*_all_measures()))


def _household_columns(frame: DataFrame, households: DataFrame, value: str) -> DataFrame:
    """Join household counts and add ``per_1k`` and ``index`` (UK = 100)."""
    hh = sized_broadcast(households.select("tv_region", "households"))
    joined = frame.join(hh, "tv_region", "left")
    everything = Window.partitionBy()
    base = 1000 * F.try_divide(
        F.sum(F.when(F.col("households").isNotNull(), F.col(value))).over(everything),
        F.sum("households").over(everything).cast("double"),
    )
    per_1k = F.try_divide(1000 * F.col(value), F.col("households").cast("double"))
    return joined.withColumn("per_1k", per_1k).withColumn("index", F.try_divide(100 * F.col("per_1k"), base))


def household_index(geo: DataFrame, households: DataFrame, metric: str, start, end) -> DataFrame:
    """A stored measure per thousand TV households per UK TV region, indexed to UK = 100."""
    check_metric(metric, MEASURES)
    per_region = _uk_period(geo, start, end).groupBy("tv_region").agg(measure_sum(metric).alias("value"))
    return _household_columns(per_region, households, "value").select(
        "tv_region", "value", "households", "per_1k", "index"
    )


def revenue_share(geo: DataFrame, start, end) -> DataFrame:
    """Each UK TV region's fraction of UK revenue."""
    per_region = _uk_period(geo, start, end).groupBy("tv_region").agg(money_sum("revenue").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return per_region.withColumn("share", F.try_divide(F.col("revenue"), total))


def region_league(geo: DataFrame, households: DataFrame, start, end) -> DataFrame:
    """UK TV regions ranked by revenue, with per-household index and revenue share."""
    per_region = _uk_period(geo, start, end).groupBy("tv_region").agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        money_sum("revenue").alias("revenue"),
    )
    with_hh = _household_columns(per_region, households, "revenue")
    everything = Window.partitionBy()
    return with_hh.select(
        "tv_region", "sessions", "transactions", "revenue", "households", "per_1k", "index",
        F.try_divide(F.col("revenue"), F.sum("revenue").over(everything)).alias("share"),
        F.rank().over(Window.orderBy(F.col("revenue").desc())).cast("int").alias("rank"),
    )


def _uk_cities(geo: DataFrame, start, end) -> DataFrame:
    return _uk_period(geo, start, end).where(F.col("city") != F.lit(NOT_SET))


def top_cities(geo: DataFrame, metric: str, start, end, k: int = 10) -> DataFrame:
    """The k UK (region, city) pairs with the greatest metric, NULLs last."""
    check_metric(metric)
    per_city = _uk_cities(geo, start, end).groupBy("region", "city").agg(*sums_for(metric))
    valued = per_city.select("region", "city", metric_from_sums(metric).alias("value"))
    order = [F.col("value").desc_nulls_last(), F.col("region").asc(), F.col("city").asc()]
    top = valued.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "region", "city", "value"
    )


CITY_TABLE_METRICS = COUNT_MEASURES + ["revenue"] + list(RATIOS)


def city_table(geo: DataFrame, start, end, search: str = "", sort: str = "sessions", k: int = 400) -> DataFrame:
    """Metrics per UK (region, city, tv_region), filtered by a case-insensitive
    substring of the city, sorted descending by ``sort`` and cut to the top k."""
    check_metric(sort, CITY_TABLE_METRICS)
    rows = _uk_cities(geo, start, end)
    if search:
        rows = rows.where(F.lower(F.col("city")).contains(F.lower(F.lit(search))))
    per_city = _with_ratios(rows.groupBy("region", "city", "tv_region").agg(*_all_measures()))
    order = [F.col(sort).desc_nulls_last(), F.col("region"), F.col("city"), F.col("tv_region")]
    top = per_city.orderBy(*order).limit(k)
    columns = ["region", "city", "tv_region"] + CITY_TABLE_METRICS
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def city_movers(geo: DataFrame, metric: str, start, end, cmp_start, cmp_end, k: int = 10) -> DataFrame:
    """UK cities with the largest gains and falls of a stored measure between
    the period and the comparison period; a city absent from one counts 0."""
    check_metric(metric, MEASURES)
    base = geo.where(is_uk("tv_region") & (F.col("city") != F.lit(NOT_SET)))
    now, before = in_period("date", start, end), in_period("date", cmp_start, cmp_end)
    both = base.where(now | before)

    def part(condition):
        column = F.when(condition, F.col(metric))
        return F.coalesce(money_sum(column) if metric == "revenue" else F.sum(column).cast("double"), F.lit(0.0))

    per_city = both.groupBy("region", "city").agg(part(now).alias("current"), part(before).alias("previous"))
    per_city = per_city.withColumn("change", F.col("current") - F.col("previous"))

    def side(direction: str, condition, primary) -> DataFrame:
        order = [primary, F.col("region").asc(), F.col("city").asc()]
        top = per_city.where(condition).orderBy(*order).limit(k)
        return top.select(
            F.lit(direction).alias("direction"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "region", "city", "current", "previous", "change",
        )

    gains = side("gain", F.col("change") > 0, F.col("change").desc())
    falls = side("fall", F.col("change") < 0, F.col("change").asc())
    return gains.unionByName(falls)


def map_points(geo: DataFrame, region_map: DataFrame, metric: str, start, end, home: str = HOME_COUNTRY) -> DataFrame:
    """Per lookup city with traffic: the measure, its TV region and coordinates."""
    check_metric(metric, MEASURES)
    rows = geo.where(in_period("date", start, end) & (F.col("country") == F.lit(home)))
    per_city = rows.groupBy("region", "city").agg(measure_sum(metric).alias("value"))
    lookup, n = prepare_region_map(region_map)
    return per_city.join(maybe_broadcast(lookup, n), ["region", "city"], "inner").select(
        "region", "city", "tv_region", "lat", "lng", "value"
    )


def store_markers(points: DataFrame, stores: DataFrame) -> DataFrame:
    """Map points as ``city`` markers plus every store with coordinates as ``store``."""
    cities = points.select(
        F.lit("city").alias("kind"), F.lit(None).cast("string").alias("name"),
        "region", "city", "tv_region", "lat", "lng", "value",
    )
    shops = stores.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        F.lit("store").alias("kind"), F.col("name"),
        F.lit(None).cast("string").alias("region"), F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("tv_region"), F.col("lat"), F.col("lng"),
        F.lit(None).cast("double").alias("value"),
    )
    return cities.unionByName(shops)


EARTH_RADIUS_KM = 6371.0
# All shops travel with every city that is looked up.
MAX_STORES = 10_000


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    lat_a, lng_a, lat_b, lng_b = (F.radians(value) for value in (lat_a, lng_a, lat_b, lng_b))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lng_b - lng_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def store_catchments(
    geo: DataFrame, region_map: DataFrame, stores: DataFrame, start, end, home: str = HOME_COUNTRY
) -> DataFrame:
    """Per store, the traffic of the lookup cities to which it is the nearest.

    Stores without coordinates are left out and identical rows count once; a
    store without cities has zeros.  Equal distances go to the least name,
    then latitude, then longitude.  ``mean_km`` weighs cities by sessions.
    Traffic is summed to one row per city before any distance is taken.  More
    than ``MAX_STORES`` stores are an error.
    """
    lookup, n = prepare_region_map(region_map)
    shops = stores.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select("name", "lat", "lng").distinct()
    if (count := shops.count()) > MAX_STORES:
        raise ValueError(f"{count} stores, at most {MAX_STORES}")
    rows = geo.where(in_period("date", start, end) & (F.col("country") == F.lit(home)))
    per_city = rows.groupBy("region", "city").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("transactions").alias("transactions"),
        F.sum(F.col("revenue").cast(MONEY)).cast(MONEY).alias("revenue"),
    )
    cities = per_city.join(maybe_broadcast(lookup, n), ["region", "city"])
    # The shops travel as one value, so cities meet them without a join.
    listed = shops.agg(F.collect_list(F.struct("name", "lat", "lng"))).scalar()
    nearest = F.array_min(F.transform("shops", lambda shop: F.struct(
        distance_km(F.col("lat"), F.col("lng"), shop["lat"], shop["lng"]).alias("km"), shop.alias("shop")
    )))
    served = cities.withColumn("shops", listed).withColumn("nearest", nearest).select(
        "nearest.shop.*", F.lit(1).alias("cities"), "sessions", "transactions", "revenue",
        (F.col("nearest.km") * F.col("sessions")).alias("km"),
    )
    nothing = shops.select("*", *[F.lit(0).alias(name) for name in ("cities", "sessions", "transactions", "revenue", "km")])
    # Without any shop a city has no nearest one.
    found = served.where(F.col("lat").isNotNull()).union(nothing).groupBy("name", "lat", "lng").agg(
        *[F.sum(name).cast("bigint").alias(name) for name in ("cities", "sessions", "transactions")],
        money_sum("revenue").alias("revenue"),
        F.sum("km").alias("km"),
    )
    return found.withColumn("mean_km", ratio(F.col("km"), F.col("sessions"))).drop("km")
