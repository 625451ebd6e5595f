"""Movements of tagged fish between river sites.

Detections of one tag can be very many, so a fish is never handled as one
group of detections: runs of detections are formed within days first, and only
the runs, a few for each day, are then ordered for each fish.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidepool.functions.time import utc_date
from tidepool.operators.telemetry import sync_detections

# The tag with which readers test themselves, in decimal form.
READER_TEST_TAGS = ("989.000000041394",)
LONGEST_ABSENCE = "INTERVAL 24 HOURS"
OLDEST_READING = "INTERVAL 24 HOURS"


def fish_detections(detections: DataFrame, test_tags: Sequence[str] = READER_TEST_TAGS) -> DataFrame:
    """Rows (fish, site, detected_at) of readable tags, a fish being the decimal form of its tag."""
    synced = sync_detections(detections)
    return synced.where(F.col("tag_decimal").isNotNull() & ~F.col("tag_decimal").isin(*test_tags)).select(
        F.col("tag_decimal").alias("fish"), "site", "detected_at")


def _begins(site: Column, since: Column, at: Column, window) -> Column:
    """Whether a visit begins here: first of all, at another site than before, or after a long absence."""
    before = F.lag(site).over(window)
    return before.isNull() | (before != site) | (at > F.lag(since).over(window) + F.expr(LONGEST_ABSENCE))


def site_visits(seen: DataFrame) -> DataFrame:
    """Visits (fish, site, arrived_at, left_at, n_detections, previous_site) from rows (fish, site, detected_at)."""
    at = F.col("detected_at")
    day = Window.partitionBy("fish", "day").orderBy("detected_at", "site")
    runs = (seen.withColumn("day", utc_date(at)).withColumn("begins", _begins(F.col("site"), at, at, day).cast("int"))
            .withColumn("run", F.sum("begins").over(day))
            .groupBy("fish", "day", "run", "site").agg(F.min(at).alias("arrived_at"), F.max(at).alias("left_at"), F.count(at).alias("n")))
    whole = Window.partitionBy("fish").orderBy("day", "run")
    return (runs.withColumn("before", F.lag("site").over(whole))
            .withColumn("begins", _begins(F.col("site"), F.col("left_at"), F.col("arrived_at"), whole))
            .withColumn("visit", F.sum(F.col("begins").cast("int")).over(whole))
            .groupBy("fish", "visit", "site").agg(
                F.min("arrived_at").alias("arrived_at"), F.max("left_at").alias("left_at"), F.sum("n").alias("n_detections"),
                F.max(F.when(F.col("begins"), F.col("before"))).alias("previous_site")).drop("visit"))


def with_temperature(visits: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the latest water temperature at the site on arrival, null where none is recent enough.

    The readings of a site that can matter for a day are joined as one short
    list, so each visit is joined once.
    """
    latest = readings.where("water_temperature IS NOT NULL").groupBy("site", "read_at").agg(
        F.max(F.struct("fetched_at", "water_temperature"))["water_temperature"].alias("water_temperature"))
    day = utc_date(F.col("read_at"))
    by_day = (latest.withColumn("day", F.explode(F.array(day, F.date_add(day, 1)))).groupBy("site", "day")
              .agg(F.collect_list(F.struct("read_at", "water_temperature")).alias("readings")))
    last = F.expr(f"""array_max(filter(readings, r -> r.read_at <= arrived_at
                      AND r.read_at >= arrived_at - {OLDEST_READING})).water_temperature""")
    return visits.withColumn("day", utc_date(F.col("arrived_at"))).join(by_day, ["site", "day"], "left").select(
        *visits.columns, last.alias("water_temperature"))


def fish_visits(detections: DataFrame, readings: DataFrame) -> DataFrame:
    """Each fish's stays at river sites, with the water temperature on arrival."""
    return with_temperature(site_visits(fish_detections(detections)), readings).select(
        "fish", "site", "arrived_at", "left_at", "n_detections", "previous_site", "water_temperature")


def run_timing(detections: DataFrame, percents: Sequence[int] = (10, 50, 90)) -> DataFrame:
    """The dates by which given percentages of each year's fish had arrived at each site."""
    year = F.year(F.col("date"))
    arrivals = (fish_detections(detections).withColumn("date", utc_date(F.col("detected_at"))).withColumn("year", year)
                .groupBy("site", "year", "fish").agg(F.min("date").alias("date")))
    # From here on at most one row for each site and day.
    daily = arrivals.groupBy("site", "year", "date").agg(F.count(F.lit(1)).alias("n"))
    season = Window.partitionBy("site", "year")
    arrived = daily.withColumn("n_fish", F.sum("n").over(season)).withColumn("by_then", F.sum("n").over(season.orderBy("date")))
    return arrived.groupBy("site", "year").agg(F.max("n_fish").alias("n_fish"), *[
        F.min(F.when(F.col("by_then") * 100 >= F.col("n_fish") * p, F.col("date"))).alias(f"day_{p}") for p in percents])
