"""Fleet analytics: distinct and top counts, duration quantiles, station graphs, a duration model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import micros_between
from tidemark.operators.graph import connected_components, pagerank
from tidemark.operators.quantiles import exact_quantiles
from tidemark.session import read_table

TOP_BIKES = 20
# Trips at most this long (and not negative) link their two stations.
LINK_MAX_MINUTES = 20


def approx_distinct_bikes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active bikes per calendar day (HyperLogLog++, 1% target error)."""
    ev = read_table(spark, root, "bike_events").filter(F.col("activity_timestamp").isNotNull())
    return ev.groupBy(F.to_date("activity_timestamp").alias("day")).agg(
        F.approx_count_distinct("bikeid", rsd=0.01).cast("double").alias("bikes")
    )


def _durations(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "trips").filter(
        F.col("end_timestamp").isNotNull() & (F.col("end_timestamp") >= F.col("start_timestamp"))
    )
    return t.select(
        "rider_type",
        (micros_between(F.col("start_timestamp"), F.col("end_timestamp")).cast("double") / F.lit(1e6)).alias(
            "duration"
        ),
    )


def approx_trip_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile trip duration per rider type.

    Computed exactly (nearest rank) with binned selection, which also meets
    any approximate bound; NULL rider type is its own group.
    """
    d = _durations(spark, root).select(
        F.col("rider_type").isNull().alias("_none"),
        F.coalesce(F.col("rider_type"), F.lit("")).alias("_rt"),
        "duration",
    )
    q = exact_quantiles(d, ["_none", "_rt"], "duration", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, bin_width=1.0)
    return q.select(
        F.when(~F.col("_none"), F.col("_rt")).alias("rider_type"),
        F.col("n").cast("long").alias("trips"),
        "p50",
        "p90",
        "p99",
    )


def approx_top_bikes(spark: SparkSession, root: str, k: int = TOP_BIKES) -> DataFrame:
    """The k bikes sending the most distinct events (counts are exact here)."""
    ev = read_table(spark, root, "bike_events").filter(F.col("bikeid").isNotNull())
    counts = ev.groupBy("bikeid").agg(F.count_distinct("seq").alias("events"))
    return counts.orderBy(F.col("events").desc(), F.col("bikeid")).limit(k)


def _station_trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips").filter(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )


def _station_nodes(trips: DataFrame) -> DataFrame:
    return (
        trips.select(F.col("start_station_id").alias("node"))
        .unionByName(trips.select(F.col("end_station_id").alias("node")))
        .distinct()
    )


def station_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of stations over the ride graph (edge weight = number of rides)."""
    trips = _station_trips(spark, root)
    edges = trips.groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    ranks = pagerank(edges, _station_nodes(trips))
    return ranks.select(F.col("node").cast("int").alias("station_id"), "rank")


def station_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Stations grouped into components linked by short rides; id = smallest station id."""
    trips = _station_trips(spark, root)
    d = micros_between(F.col("start_timestamp"), F.col("end_timestamp"))
    links = trips.filter((d >= 0) & (d <= F.lit(LINK_MAX_MINUTES * 60 * 1_000_000))).select(
        F.col("start_station_id").alias("a"), F.col("end_station_id").alias("b")
    )
    comps = connected_components(links.distinct(), _station_nodes(trips))
    return comps.select(F.col("node").cast("int").alias("station_id"), F.col("label").cast("int").alias("component_id"))


def trip_duration_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted ride duration from start and end station, hour, weekday and rider type.

    Boosted trees on log duration.  Stations enter by their coordinates and
    the distance between them, so stations with few rides are predicted too.
    Splits that explain next to nothing are not made: where durations follow
    none of the inputs, the prediction is their mean.
    The fifth of the rides picked by a hash of the trip id is held out of
    training; every usable ride is returned with its prediction and whether it
    was held out.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    t = read_table(spark, root, "trips").filter(
        F.col("end_timestamp").isNotNull() & (F.col("end_timestamp") >= F.col("start_timestamp"))
    )
    places = ["start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude"]
    north = F.radians(F.col(places[2]) - F.col(places[0]))
    east = F.radians(F.col(places[3]) - F.col(places[1])) * F.cos(F.radians(places[0]))
    rides = t.select(
        "trip_id",
        *[F.coalesce(F.col(p).cast("double"), F.lit(0.0)).alias(p) for p in places],
        F.coalesce(F.lit(6371.0) * F.hypot(north, east), F.lit(-1.0)).alias("kilometres"),
        F.hour("start_timestamp").cast("double").alias("hour"),
        F.dayofweek("start_timestamp").cast("double").alias("weekday"),
        F.coalesce(F.col("rider_type"), F.lit("none")).alias("rider"),
        (micros_between(F.col("start_timestamp"), F.col("end_timestamp")).cast("double") / F.lit(1e6)).alias(
            "duration_seconds"
        ),
        (F.pmod(F.xxhash64("trip_id"), F.lit(5)) == 0).alias("held_out"),
    ).withColumn("label", F.log1p("duration_seconds"))
    model = Pipeline(stages=[
        StringIndexer(inputCol="rider", outputCol="rider_index", handleInvalid="keep"),
        VectorAssembler(inputCols=[*places, "kilometres", "hour", "weekday", "rider_index"], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxDepth=3, maxIter=20, stepSize=0.2, seed=17,
                     minInfoGain=0.01, minInstancesPerNode=20),
    ]).fit(rides.filter(~F.col("held_out")))
    return model.transform(rides).select(
        "trip_id", "duration_seconds", F.expm1("prediction").alias("predicted_seconds"), "held_out"
    )


APPROX_DISTINCT_BIKES_DAILY_EXACT_SQL = """
SELECT CAST(activity_timestamp AS DATE) AS day, CAST(count(DISTINCT bikeid) AS DOUBLE) AS bikes
FROM bike_events WHERE activity_timestamp IS NOT NULL GROUP BY 1
"""

APPROX_TRIP_DURATION_QUANTILES_EXACT_SQL = """
WITH d AS (SELECT rider_type, date_diff('microsecond', start_timestamp, end_timestamp) / 1e6 AS duration
           FROM trips WHERE end_timestamp IS NOT NULL AND end_timestamp >= start_timestamp)
SELECT rider_type, count(*) AS trips, quantile_disc(duration, 0.5) AS p50,
       quantile_disc(duration, 0.9) AS p90, quantile_disc(duration, 0.99) AS p99
FROM d GROUP BY rider_type
"""

APPROX_TOP_BIKES_EXACT_SQL = """
SELECT bikeid, count(DISTINCT seq) AS events FROM bike_events WHERE bikeid IS NOT NULL
GROUP BY bikeid ORDER BY events DESC, bikeid LIMIT 20
"""

STATION_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE t AS (SELECT * FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL),
nodes AS (SELECT start_station_id AS n FROM t UNION SELECT end_station_id FROM t),
e AS (SELECT start_station_id AS a, end_station_id AS b FROM t
      WHERE date_diff('microsecond', start_timestamp, end_timestamp) BETWEEN 0 AND 1200000000),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(n, r) AS (SELECT n, n FROM nodes UNION SELECT reach.n, u.b FROM reach JOIN u ON u.a = reach.r)
SELECT n AS station_id, min(r) AS component_id FROM reach GROUP BY n
"""
