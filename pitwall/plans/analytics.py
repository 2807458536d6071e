"""Race analytics over the processed fact tables: careers, team-mate duels,
lap-time distributions, fastest laps, laps led, position changes, gaps to
the leader, stints, pit stops, qualifying times and per-race summaries.

Windows are partitioned by race (and driver, or lap), never by driver alone:
one long-serving driver holds a tenth of all laps, while a race is small.
Per-driver totals use grouped aggregation, whose map-side partial step
absorbs such a hot key before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.datasets import LAP_TIMES, LAST_DROP, PIT_STOPS, QUALIFYING, RACES, RESULTS
from pitwall.functions.columns import clock_to_ms, lap_time_ms
from pitwall.operators.merge import require_unique_keys
from pitwall.plans.ingest import processed_facts
from pitwall.sources.raw import read_raw

#: Rank error allowed to the approximate lap-time percentiles, as a fraction
#: of a race's lap count (``percentile_approx`` accuracy is its inverse).
PERCENTILE_RANK_ERROR = 0.001
#: Relative standard deviation of the approximate distinct count; the report
#: promises counts within 5%, five deviations away.
DISTINCT_RSD = 0.01


def season_of_races(spark: SparkSession, raw_root: str, file_date: str = LAST_DROP) -> DataFrame:
    """``race_id`` → ``race_year`` of one drop."""
    return race_rows(spark, raw_root, file_date).distinct()


def race_rows(spark: SparkSession, raw_root: str, file_date: str = LAST_DROP) -> DataFrame:
    """``race_id`` and ``race_year`` of every distinct race row of one drop; a race
    that the drop describes in two ways has two rows."""
    return (
        read_raw(spark, raw_root, RACES)
        .filter(F.col("file_date") == F.lit(file_date))
        .drop("landed_at")
        .distinct()
        .select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"))
    )


# -- pure transforms ---------------------------------------------------------

def career_summary(results: DataFrame, qualifying: DataFrame, laps: DataFrame) -> DataFrame:
    """Per driver id found in any table: starts, wins, podiums, points, poles, laps."""
    zero = F.lit(0).cast(T.LongType())
    no_points = F.lit(None).cast(T.DoubleType())
    from_results = results.filter(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.sum(F.col("points").cast(T.DoubleType())).alias("points"),
        zero.alias("poles"),
        zero.alias("laps"),
    )
    from_qualifying = qualifying.filter(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        zero.alias("starts"), zero.alias("wins"), zero.alias("podiums"), no_points.alias("points"),
        F.count_if(F.col("position") == 1).alias("poles"), zero.alias("laps"),
    )
    from_laps = laps.filter(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        zero.alias("starts"), zero.alias("wins"), zero.alias("podiums"), no_points.alias("points"),
        zero.alias("poles"), F.count(F.lit(1)).alias("laps"),
    )
    both = from_results.unionByName(from_qualifying).unionByName(from_laps)
    return both.groupBy("driver_id").agg(
        F.sum("starts").cast(T.LongType()).alias("starts"),
        F.sum("wins").cast(T.LongType()).alias("wins"),
        F.sum("podiums").cast(T.LongType()).alias("podiums"),
        F.sum("points").alias("points"),
        F.sum("poles").cast(T.LongType()).alias("poles"),
        F.sum("laps").cast(T.LongType()).alias("laps"),
    )


def head_to_head(results: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per season, team and pair of team-mates (``driver_a < driver_b``): races
    in which both had a classified order, and how often ``driver_a`` was ahead.

    Rows are first collapsed to one per (race, team, driver) holding that
    driver's finishing orders, so the pairing joins drivers, not rows; a
    driver with two rows in a race contributes every combination.
    """
    usable = results.join(seasons, "race_id").filter(
        F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull()
        & F.col("position_order").isNotNull()
    )
    entries = usable.groupBy("race_year", "race_id", "constructor_id", "driver_id").agg(
        F.collect_list("position_order").alias("orders")
    )
    a = entries.alias("a")
    b = entries.alias("b")
    pairs = a.join(
        b,
        (F.col("a.race_id") == F.col("b.race_id"))
        & (F.col("a.constructor_id") == F.col("b.constructor_id"))
        & (F.col("a.driver_id") < F.col("b.driver_id")),
    )
    ahead = F.aggregate(
        F.col("a.orders"),
        F.lit(0).cast(T.LongType()),
        lambda acc, pa: acc + F.size(F.filter(F.col("b.orders"), lambda pb: pa < pb)).cast(T.LongType()),
    )
    return pairs.groupBy(
        F.col("a.race_year").alias("race_year"),
        F.col("a.constructor_id").alias("constructor_id"),
        F.col("a.driver_id").alias("driver_a"),
        F.col("b.driver_id").alias("driver_b"),
    ).agg(
        F.sum(F.size("a.orders").cast(T.LongType()) * F.size("b.orders").cast(T.LongType())).alias("races"),
        F.sum(ahead).alias("a_ahead"),
    )


def lap_percentiles(laps: DataFrame, rank_error: float = PERCENTILE_RANK_ERROR) -> DataFrame:
    """Per race: lap count, approximate median and 90th percentile lap time."""
    accuracy = int(round(1 / rank_error))
    timed = laps.filter(F.col("race_id").isNotNull() & F.col("milliseconds").isNotNull())
    return timed.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "race_id", "laps",
        F.col("q")[0].cast(T.IntegerType()).alias("p50_ms"),
        F.col("q")[1].cast(T.IntegerType()).alias("p90_ms"),
    )


def drivers_per_season(results: DataFrame, seasons: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct drivers per season (HyperLogLog++)."""
    return results.join(seasons, "race_id").groupBy("race_year").agg(
        F.approx_count_distinct("driver_id", rsd).alias("drivers")
    )


def _keyed_laps(laps: DataFrame) -> DataFrame:
    return laps.filter(
        F.col("race_id").isNotNull() & F.col("driver_id").isNotNull() & F.col("lap").isNotNull()
    )


def fastest_laps(laps: DataFrame) -> DataFrame:
    """Per race, the driver or drivers who set its fastest lap, with their first
    lap at that time."""
    timed = _keyed_laps(laps).filter(F.col("milliseconds").isNotNull())
    drivers = timed.groupBy("race_id", "driver_id").agg(F.min(F.struct("milliseconds", "lap")).alias("best"))
    fastest = F.min("best.milliseconds").over(Window.partitionBy("race_id"))
    return drivers.withColumn("fastest", fastest).filter("best.milliseconds = fastest").select(
        "race_id", "driver_id", "best.lap", "best.milliseconds"
    )


def laps_led(laps: DataFrame) -> DataFrame:
    """Per race and driver who led: laps at position 1 and the first of them."""
    return _keyed_laps(laps).filter(F.col("position") == 1).groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps_led"), F.min("lap").alias("first_lap_led")
    )


def position_changes(laps: DataFrame) -> DataFrame:
    """Per race and lap from 2 on: drivers who gained and lost places since the
    previous lap (a driver without a row on the previous lap does not count)."""
    by_driver = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    rows = _keyed_laps(laps).withColumns(
        {"__prev_lap": F.lag("lap").over(by_driver), "__prev_pos": F.lag("position").over(by_driver)}
    )
    follows = F.col("__prev_lap") == F.col("lap") - 1
    return rows.filter(F.col("lap") >= 2).groupBy("race_id", "lap").agg(
        F.count_if(follows & (F.col("position") < F.col("__prev_pos"))).alias("gains"),
        F.count_if(follows & (F.col("position") > F.col("__prev_pos"))).alias("losses"),
    )


def gaps_to_leader(laps: DataFrame) -> DataFrame:
    """Each driver's cumulative race time after each lap and the gap to the
    fastest cumulative time at that lap.  The cumulative time is NULL when any
    lap from 1 up to this one is missing or has no time."""
    rows = _keyed_laps(laps)
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = F.when((F.col("lap") >= 1) & F.col("milliseconds").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    from_lap_one = F.when(F.col("lap") >= 1, F.col("milliseconds").cast(T.LongType()))
    with_sum = rows.withColumns(
        {"__sum": F.sum(from_lap_one).over(so_far), "__timed": F.sum(counted).over(so_far)}
    )
    cumulative = F.when(
        (F.col("lap") >= 1) & (F.col("__timed") == F.col("lap")), F.col("__sum")
    ).cast(T.LongType())
    with_cum = with_sum.withColumn("cumulative_ms", cumulative)
    leader = F.min("cumulative_ms").over(Window.partitionBy("race_id", "lap"))
    return with_cum.select(
        "race_id", "driver_id", "lap", "cumulative_ms",
        (F.col("cumulative_ms") - leader).alias("gap_ms"),
    )


def stops_by_race(pit_stops: DataFrame) -> DataFrame:
    """Per race, a map from each driver with a pit stop to the different laps of the stops.

    Joined by race, it leaves laps where they are grouped by race.
    """
    stops = pit_stops.dropna(subset=["race_id", "driver_id", "lap"]).groupBy("race_id", "driver_id").agg(F.collect_set("lap").alias("stops"))
    return stops.groupBy("race_id").agg(F.map_from_entries(F.collect_list(F.struct("driver_id", "stops"))).alias("drivers"))


def stints(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Split each driver's race at its pit-stop laps: a lap's stint is one plus
    the number of distinct stop laps strictly before it."""
    rows = _keyed_laps(laps).select("race_id", "driver_id", "lap", "milliseconds").join(stops_by_race(pit_stops), "race_id", "left")
    earlier = F.filter(F.try_element_at("drivers", F.col("driver_id")), lambda stop: stop < F.col("lap"))
    stint = (F.coalesce(F.array_size(earlier), F.lit(0)) + 1).cast(T.IntegerType())
    return rows.select("race_id", "driver_id", "lap", "milliseconds", stint.alias("stint")).groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"),
        F.avg("milliseconds").alias("avg_ms"),
    )


def pit_summary(pit_stops: DataFrame) -> DataFrame:
    """Per race and driver: stops, total and longest stationary time; the text
    duration stands in where milliseconds are missing."""
    stop_ms = F.coalesce(F.col("milliseconds"), clock_to_ms(F.col("duration"))).cast(T.LongType())
    return (
        pit_stops.filter(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("stops"), F.sum(stop_ms).alias("total_ms"), F.max(stop_ms).alias("longest_ms"))
    )


def qualifying_times(qualifying: DataFrame) -> DataFrame:
    """Each entry's best session time in milliseconds and its rank in the race
    (ties share a rank; entries without a time get no rank)."""
    best = F.least(lap_time_ms(F.col("q1")), lap_time_ms(F.col("q2")), lap_time_ms(F.col("q3")))
    rows = qualifying.filter(F.col("qualify_id").isNotNull() & F.col("race_id").isNotNull()).withColumn(
        "best_ms", best.cast(T.IntegerType())
    )
    in_race = Window.partitionBy("race_id").orderBy(F.col("best_ms").asc_nulls_last())
    return rows.select(
        "qualify_id", "race_id", "driver_id", "best_ms",
        F.when(F.col("best_ms").isNotNull(), F.rank().over(in_race)).alias("time_rank"),
    )


def race_summaries(races: DataFrame, results: DataFrame, qualifying: DataFrame,
                   pit_stops: DataFrame, laps: DataFrame) -> DataFrame:
    """One row per race: winner, pole sitter, classified finishers, pit stops
    and fastest lap.  Each fact is first reduced to one row per race, so the
    final joins are race-sized."""
    winners = results.filter(F.col("position") == 1).groupBy("race_id").agg(
        F.min_by("driver_id", "result_id").alias("winner_driver_id")
    )
    finishers = results.groupBy("race_id").agg(F.count("position").alias("finishers"))
    poles = qualifying.filter(F.col("position") == 1).groupBy("race_id").agg(
        F.min_by("driver_id", "qualify_id").alias("pole_driver_id")
    )
    stops = pit_stops.groupBy("race_id").agg(F.count(F.lit(1)).alias("pit_stops"))
    fastest = laps.groupBy("race_id").agg(F.min("milliseconds").alias("fastest_lap_ms"))
    out = races
    for part in (winners, poles, finishers, stops, fastest):
        out = out.join(part, "race_id", "left")
    return out.select(
        "race_id", "race_year", "winner_driver_id", "pole_driver_id",
        F.coalesce("finishers", F.lit(0)).cast(T.LongType()).alias("finishers"),
        F.coalesce("pit_stops", F.lit(0)).cast(T.LongType()).alias("pit_stops"),
        F.col("fastest_lap_ms").cast(T.IntegerType()).alias("fastest_lap_ms"),
    )


def places_gained(results: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per season and driver: starts from the grid and places gained to the finish."""
    usable = results.join(seasons, "race_id").filter(
        F.col("driver_id").isNotNull() & (F.col("grid") > 0) & F.col("position_order").isNotNull()
    )
    return usable.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.sum((F.col("grid") - F.col("position_order")).cast(T.LongType())).alias("places_gained"),
    )


# -- jobs over the landed raw tables -------------------------------------------

def _facts(spark: SparkSession, raw_root: str, dataset, last_drop: str = LAST_DROP) -> DataFrame:
    return processed_facts(spark, raw_root, dataset, last_drop)


def driver_career_summary(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """Career totals per driver across results, qualifying and laps."""
    return career_summary(
        _facts(spark, raw_root, RESULTS, last_drop), _facts(spark, raw_root, QUALIFYING, last_drop), _facts(spark, raw_root, LAP_TIMES, last_drop)
    )


def teammate_head_to_head(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """How often each pair of team-mates finished ahead of the other, per season."""
    return head_to_head(_facts(spark, raw_root, RESULTS, last_drop), season_of_races(spark, raw_root, last_drop))


def lap_time_percentiles(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """Approximate median and 90th percentile lap time per race."""
    return lap_percentiles(_facts(spark, raw_root, LAP_TIMES, last_drop))


def distinct_drivers_per_season_approx(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """Approximate number of distinct drivers per season."""
    return drivers_per_season(_facts(spark, raw_root, RESULTS, last_drop), season_of_races(spark, raw_root, last_drop))


def fastest_laps_per_race(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """The fastest lap of every race and who set it."""
    return fastest_laps(_facts(spark, raw_root, LAP_TIMES, last_drop))


def laps_led_per_race(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """Laps led per race and driver."""
    return laps_led(_facts(spark, raw_root, LAP_TIMES, last_drop))


def overtakes_per_lap(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """Places gained and lost per race and lap."""
    return position_changes(_facts(spark, raw_root, LAP_TIMES, last_drop))


def gap_to_leader(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """Cumulative race time and gap to the leader after every lap."""
    return gaps_to_leader(_facts(spark, raw_root, LAP_TIMES, last_drop))


def stints_between_stops(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """Stints between pit stops per race and driver."""
    return stints(_facts(spark, raw_root, LAP_TIMES, last_drop), _facts(spark, raw_root, PIT_STOPS, last_drop))


def pit_stop_summary(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """Pit stops, total and longest stationary time per race and driver."""
    return pit_summary(_facts(spark, raw_root, PIT_STOPS, last_drop))


def qualifying_best_times(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """Best qualifying time of each entry and its rank in the race."""
    return qualifying_times(_facts(spark, raw_root, QUALIFYING, last_drop))


def race_summary(spark: SparkSession, raw_root: str, file_date: str = LAST_DROP) -> DataFrame:
    """One row per race of the latest calendar, combining every fact table."""
    races = (
        read_raw(spark, raw_root, RACES)
        .filter((F.col("file_date") == F.lit(file_date)) & F.col("raceId").isNotNull())
        .drop("file_date", "landed_at")
        .distinct()
    )
    races = require_unique_keys(races, ["raceId"], "calendar").select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year")
    )
    return race_summaries(
        races,
        _facts(spark, raw_root, RESULTS, file_date),
        _facts(spark, raw_root, QUALIFYING, file_date),
        _facts(spark, raw_root, PIT_STOPS, file_date),
        _facts(spark, raw_root, LAP_TIMES, file_date),
    )


def positions_gained(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """Starts and places gained from grid to finish per season and driver."""
    return places_gained(_facts(spark, raw_root, RESULTS, last_drop), race_rows(spark, raw_root, last_drop))
