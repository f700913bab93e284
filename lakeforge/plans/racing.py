"""Motor-racing lakehouse: feed ingestion, per-delivery merges and reports.

Raw feeds arrive as dated deliveries (``file_date``).  Dimension feeds
(circuits, races, constructors, drivers) are full snapshots; fact feeds
(results, pit stops, lap times, qualifying) are merged into processed
Parquet tables partitioned by ranges of ``race_id``, so each delivery rewrites
only the ranges of its races.  Reports are pure DataFrame functions over the
processed tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.scalars import combine_timestamp
from lakeforge.operators import changes, relational
from lakeforge.operators.aggregates import correlation_matrix, describe, profile
from lakeforge.operators.joins import lookup
from lakeforge.operators.ordering import rows_at_extreme
from lakeforge.operators.windows import rank_groups, rank_within

# Feed column renames (delivered camelCase to processed snake_case).
RESULTS_RENAME = {
    "resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
    "constructorId": "constructor_id", "positionText": "position_text",
    "positionOrder": "position_order", "fastestLap": "fastest_lap",
    "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed",
}
PIT_STOPS_RENAME = {"raceId": "race_id", "driverId": "driver_id"}
LAP_TIMES_RENAME = {"raceId": "race_id", "driverId": "driver_id"}
QUALIFYING_RENAME = {"qualifyId": "qualify_id", "raceId": "race_id", "driverId": "driver_id",
                     "constructorId": "constructor_id"}
CIRCUITS_RENAME = {"circuitId": "circuit_id", "circuitRef": "circuit_ref", "lat": "latitude",
                   "lng": "longitude", "alt": "altitude"}
RACES_RENAME = {"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id"}
CONSTRUCTORS_RENAME = {"constructorId": "constructor_id", "constructorRef": "constructor_ref"}
DRIVERS_RENAME = {"driverId": "driver_id", "driverRef": "driver_ref"}

RESULTS_COLUMNS = ["result_id", "race_id", "driver_id", "constructor_id", "number", "grid",
                   "position", "position_text", "position_order", "points", "laps", "time",
                   "milliseconds", "fastest_lap", "rank", "fastest_lap_time",
                   "fastest_lap_speed", "file_date", "ingestion_date"]

#: Partition column of the tables merged by race: the first race id of the row's range.
RACE_RANGE = "races_from"
#: Race ids in a range.  A folder for each race would make more files than rows are worth.
RACES_PER_RANGE = 100

#: Merge keys of the dated feeds; every key includes the race, which gives the partition.
FACT_KEYS = {
    "results": ["result_id", "race_id"],
    "pit_stops": ["race_id", "driver_id", "stop"],
    "lap_times": ["race_id", "driver_id", "lap"],
    "qualifying": ["qualify_id", "race_id"],
}
FACT_RENAMES = {"results": RESULTS_RENAME, "pit_stops": PIT_STOPS_RENAME,
                "lap_times": LAP_TIMES_RENAME, "qualifying": QUALIFYING_RENAME}
DIMENSION_FEEDS = ["circuits", "races", "constructors", "drivers"]
FACT_FEEDS = ["results", "pit_stops", "lap_times", "qualifying"]
#: Load order of one delivery.
FEED_ORDER = DIMENSION_FEEDS + FACT_FEEDS


def stamp(df: DataFrame, data_source: str | None, file_date, now: Column | None = None) -> DataFrame:
    """Add ``data_source``, ``file_date`` and ``ingestion_date`` (load time)."""
    cols = {}
    if data_source is not None:
        cols["data_source"] = F.lit(data_source)
    if file_date is not None:
        cols["file_date"] = F.lit(file_date).cast("date")
    cols["ingestion_date"] = now if now is not None else F.current_timestamp()
    return df.withColumns(cols)


def driver_full_name(name_struct: str = "name") -> Column:
    """Forename, one space, surname; NULL when either part or the struct is NULL."""
    return F.concat(F.col(f"{name_struct}.forename"), F.lit(" "), F.col(f"{name_struct}.surname"))


# ---------------------------------------------------------------------------
# Dimension feeds (full snapshots)


def process_circuits(raw: DataFrame, data_source: str, file_date) -> DataFrame:
    """Processed circuits: snake_case names, url dropped, load stamps."""
    out = relational.rename(raw.drop("url"), CIRCUITS_RENAME)
    out = out.select("circuit_id", "circuit_ref", "name", "location", "country",
                     "latitude", "longitude", "altitude")
    return stamp(out, data_source, file_date)


def process_races(raw: DataFrame, data_source: str, file_date) -> DataFrame:
    """Processed races: combined race timestamp, snake_case names, load stamps."""
    out = raw.withColumn("race_timestamp", combine_timestamp("date", "time"))
    out = relational.rename(out, RACES_RENAME).select(
        "race_id", "race_year", "round", "circuit_id", "name", "race_timestamp")
    return stamp(out, data_source, file_date)


def process_constructors(raw: DataFrame, data_source: str, file_date) -> DataFrame:
    """Processed constructors: snake_case names, url dropped, load stamps."""
    out = relational.rename(raw.drop("url"), CONSTRUCTORS_RENAME)
    return stamp(out.select("constructor_id", "constructor_ref", "name", "nationality"),
                 data_source, file_date)


def process_drivers(raw: DataFrame, data_source: str, file_date) -> DataFrame:
    """Processed drivers: one full name, url dropped, load stamps."""
    out = raw.withColumn("full_name", driver_full_name()).drop("name", "url")
    out = relational.rename(out, {**DRIVERS_RENAME, "full_name": "name"})
    return stamp(out.select("driver_id", "driver_ref", "number", "code", "name", "dob",
                            "nationality"), data_source, file_date)


DIMENSION_PROCESSORS = {"circuits": process_circuits, "races": process_races,
                        "constructors": process_constructors, "drivers": process_drivers}


def write_dimension(raw: DataFrame, feed: str, target_path: str, data_source: str, file_date) -> DataFrame:
    """Replace the processed dimension table with this snapshot; returns the rows written.

    Races are laid out by ``race_year``.
    """
    out = DIMENSION_PROCESSORS[feed](raw, data_source, file_date)
    w = out.write.mode("overwrite")
    if feed == "races":
        w = w.partitionBy("race_year")
    w.parquet(target_path)
    return out


def load_dimension(spark: SparkSession, raw: DataFrame, feed: str, target_path: str,
                   data_source: str, file_date) -> DataFrame:
    """Replace the processed dimension table with this snapshot; returns the written table."""
    out = write_dimension(raw, feed, target_path, data_source, file_date)
    return spark.read.parquet(target_path).select(*out.columns)


# ---------------------------------------------------------------------------
# Fact feeds (dated deliveries merged into race partitions)


def process_fact(raw: DataFrame, feed: str, data_source: str | None = None,
                 file_date=None, keep: Sequence[str] | None = None) -> DataFrame:
    """Rename a fact delivery, drop the status, dedupe it, and stamp it.

    Results collapse rows sharing (race, driver) to the greatest result id;
    other feeds collapse rows sharing the merge key (identical repeats count
    once).  ``file_date`` given here overrides the delivered column.
    ``keep`` limits the value columns carried (keys are always kept), so a
    report reads only the columns it uses.
    """
    if keep is not None:
        inverse = {v: k for k, v in FACT_RENAMES[feed].items()}
        needed = set(FACT_KEYS[feed]) | {"file_date", *keep}
        if feed == "results":
            needed |= {"race_id", "driver_id", "result_id"}
        raw = raw.select(*[c for c in raw.columns if FACT_RENAMES[feed].get(c, c) in needed
                           or inverse.get(c, c) in needed])
    out = relational.rename(raw, FACT_RENAMES[feed])
    if feed == "results":
        out = out.drop("statusId")
    if file_date is not None:
        out = out.withColumn("file_date", F.lit(file_date).cast("date"))
    out = out.filter(F.col("file_date").isNotNull())
    if feed == "results":
        out = relational.dedupe(out, ["file_date", "race_id", "driver_id"], [F.col("result_id")])
        out = relational.dedupe(out, ["file_date", *FACT_KEYS[feed]], [F.col("driver_id")])
    else:
        out = relational.dedupe(out, ["file_date", *FACT_KEYS[feed]], [])
    if data_source is not None:
        out = out.withColumn("data_source", F.lit(data_source))
    return out.withColumn("ingestion_date", F.current_timestamp())


def newest_rows(processed: DataFrame, feed: str) -> DataFrame:
    """What merging several processed deliveries in date order leaves of them.

    The newest delivery's row of each merge key.  A key with a NULL never
    matches, so such rows stay once for each delivery.
    """
    keys = FACT_KEYS[feed]
    unmatched = F.when(F.greatest(*[F.col(k).isNull() for k in keys]), F.col("file_date"))
    return relational.dedupe(processed.withColumn("_unmatched", unmatched), [*keys, "_unmatched"],
                             [F.col("file_date")]).drop("_unmatched")


def race_range(race: str) -> Column:
    """The partition that a race id belongs to."""
    return F.col(race) - F.pmod(race, F.lit(RACES_PER_RANGE))


def by_race_range(rows: DataFrame) -> DataFrame:
    """Rows with the partition that their race belongs to."""
    return rows.withColumn(RACE_RANGE, race_range("race_id"))


def merge_fact_delivery(spark: SparkSession, raw_delivery: DataFrame, feed: str,
                        target_path: str, file_date=None) -> DataFrame:
    """Merge one delivery into the processed fact table; idempotent on rerun."""
    src = by_race_range(process_fact(raw_delivery, feed, file_date=file_date))
    return changes.merge_into_path(spark, src, target_path, FACT_KEYS[feed], RACE_RANGE).drop(RACE_RANGE)


def current_state(raw: DataFrame, feed: str, keep: Sequence[str] | None = None) -> DataFrame:
    """The processed fact table after applying every delivery in order.

    Equal by construction to running :func:`merge_fact_delivery` for each
    delivery ascending: per merge key, the newest delivery's row wins.
    ``keep`` restricts the value columns (see :func:`process_fact`).
    """
    per_delivery = process_fact(raw, feed, keep=keep)
    return relational.dedupe(per_delivery, FACT_KEYS[feed], [F.col("file_date")])


def deliveries(df: DataFrame, col: str = "file_date") -> list[_dt.date]:
    """Distinct non-NULL delivery dates, ascending (one value per delivery)."""
    rows = df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col).collect()
    return [r[0] for r in rows]


# ---------------------------------------------------------------------------
# Presentation and reports


def dimension_frames(races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                     constructors: DataFrame) -> dict[str, DataFrame]:
    """Raw dimension feeds reduced to the attributes reports need."""
    return {
        "races": races.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
                              F.col("name").alias("race_name"),
                              combine_timestamp("date", "time").alias("race_date"),
                              F.col("circuitId").alias("circuit_id"),
                              F.col("date").alias("race_day")),
        "circuits": circuits.select(F.col("circuitId").alias("circuit_id"),
                                    F.col("location").alias("circuit_location")),
        "drivers": drivers.select(F.col("driverId").alias("driver_id"),
                                  driver_full_name().alias("driver_name"),
                                  F.col("number").alias("driver_number"),
                                  F.col("nationality").alias("driver_nationality")),
        "constructors": constructors.select(F.col("constructorId").alias("constructor_id"),
                                            F.col("name").alias("team")),
    }


RACE_RESULTS_COLUMNS = ["race_id", "driver_id", "race_year", "race_name", "race_date",
                        "circuit_location", "driver_name", "driver_number",
                        "driver_nationality", "team", "grid", "fastest_lap", "race_time",
                        "points", "position", "file_date", "created_date"]


def _dim_join(df: DataFrame, dims: dict, name: str, on, cols=None) -> DataFrame:
    dim = dims[name] if cols is None else dims[name].select(*cols)
    return lookup(df, dim, on, "inner")


def race_results(current: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Each current result joined (inner) to race, circuit, driver and team.

    One row per (race, driver): the latest delivery, then the greatest
    result id.  Keeps ``constructor_id`` for the team standings.
    """
    rr = current.select("result_id", "race_id", "driver_id", "constructor_id", "grid",
                        "fastest_lap", F.col("time").alias("race_time"), "points", "position",
                        "file_date")
    rr = relational.dedupe(rr, ["race_id", "driver_id"], [F.col("file_date"), F.col("result_id")])
    rr = _dim_join(rr, dims, "races", "race_id",
                   ["race_id", "race_year", "race_name", "race_date", "circuit_id"])
    rr = _dim_join(rr, dims, "circuits", "circuit_id")
    rr = _dim_join(rr, dims, "drivers", "driver_id")
    rr = _dim_join(rr, dims, "constructors", "constructor_id")
    return rr.withColumn("created_date", F.current_timestamp()).select(
        *RACE_RESULTS_COLUMNS, "constructor_id")


def standings(rr: DataFrame, entity: str = "driver") -> DataFrame:
    """Season standings: summed points, wins and rank by points then wins."""
    if entity == "driver":
        keys = ["race_year", "driver_id"]
        attrs = [F.max("driver_name").alias("driver_name"),
                 F.max("driver_nationality").alias("driver_nationality")]
    else:
        keys = ["race_year", "constructor_id"]
        attrs = [F.max("team").alias("team")]
    agg = rr.groupBy(*keys).agg(*attrs, F.sum(F.col("points").cast("double")).alias("total_points"),
                                F.count_if(F.col("position") == 1).alias("wins"))
    ranked = rank_within(agg, ["race_year"],
                         [F.col("total_points").desc_nulls_last(), F.col("wins").desc()])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def standings_columns(entity: str) -> list[str]:
    """Output columns of the driver or team standings."""
    if entity == "driver":
        return ["race_year", "driver_id", "driver_name", "driver_nationality", "total_points",
                "wins", "rank"]
    return ["race_year", "constructor_id", "team", "total_points", "wins", "rank"]


def top_ten_points(delivery_rows: DataFrame, dims: dict[str, DataFrame],
                   cutoff: int = 10, keep: Sequence[str] = ()) -> DataFrame:
    """A delivery's top-ten finishes scored as ``cutoff + 1 - position``, with the columns of ``keep``."""
    top = delivery_rows.filter(F.col("position").isNotNull() & (F.col("position") <= cutoff))
    top = _dim_join(top, dims, "races", "race_id", ["race_id", "race_year"])
    top = _dim_join(top, dims, "drivers", "driver_id", ["driver_id", "driver_name"])
    top = _dim_join(top, dims, "constructors", "constructor_id",
                    ["constructor_id", F.col("team").alias("team_name")])
    return top.select("race_year", "team_name", "driver_id", "driver_name", "race_id",
                      "position", "points", *[c for c in keep if c in top.columns],
                      (F.lit(cutoff + 1) - F.col("position")).cast("int").alias("calculated_points"))


def scored_results(raw: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """What merging every delivery's scored finishes in order leaves, without the load times.

    Of a driver's finishes in one race, the first delivery names season, team and
    driver, and the last one gives position and points.
    """
    top = top_ten_points(process_fact(raw, "results", keep=["constructor_id", "position", "points"]), dims, keep=["file_date"])
    first, last = ["race_year", "team_name", "driver_name"], ["position", "points", "calculated_points"]
    merged = top.groupBy("driver_id", "race_id").agg(F.min(F.struct("file_date", *first)).alias("first"), F.max(F.struct("file_date", *last)).alias("last"))
    return merged.select("driver_id", "race_id", *[f"first.{c}" for c in first], *[f"last.{c}" for c in last])


CALCULATED_COLUMNS = ["race_year", "team_name", "driver_id", "driver_name", "race_id",
                      "position", "points", "calculated_points", "created_date", "updated_date"]


def merge_calculated(spark: SparkSession, scored: DataFrame, target_path: str,
                     known: set | None = None) -> DataFrame:
    """Merge scored rows on (driver, race) with created and updated times.

    Only the race ranges present in the delivery are read and
    rewritten.  Matches update position, points and calculated points.
    ``known`` tracks the race ranges already written (pass the same set
    for every delivery of a run; a fresh set lists the table once).
    """
    now = F.current_timestamp()
    scored = by_race_range(scored)
    columns = [*[c for c in CALCULATED_COLUMNS if c not in ("created_date", "updated_date")], RACE_RANGE]
    schema = scored.select(*columns, now.alias("created_date"), now.alias("updated_date")).schema
    if known is None:
        existing = changes.read_if_exists(spark, target_path, schema)
        known = set() if existing is None else set(changes.partition_values(existing, RACE_RANGE))
    keys = ["driver_id", "race_id"]
    insert = {c: c for c in columns}
    update = {"position": "position", "points": "points", "calculated_points": "calculated_points"}

    def combine(affected, source):
        return changes.merge(affected, source, keys, update, insert, now)

    changes.merge_into_known(spark, scored, target_path, keys, RACE_RANGE, known,
                             combine=combine, schema=schema)
    return changes.read_table(spark, target_path, schema).drop(RACE_RANGE)


def dominance(calculated: DataFrame, entity: str = "driver", min_races: int = 50,
              years: tuple[int, int] | None = None) -> DataFrame:
    """Count, sum and mean of calculated points per driver or team name."""
    src = calculated
    if years is not None:
        src = src.filter(F.col("race_year").between(years[0], years[1]))
    if entity == "driver":
        keys, attrs = ["driver_id"], [F.max("driver_name").alias("driver_name")]
    else:
        keys, attrs = ["team_name"], []
    agg = src.groupBy(*keys).agg(*attrs, F.count(F.lit(1)).alias("total_races"),
                                 F.sum("calculated_points").cast("bigint").alias("total_points"))
    return (agg.filter(F.col("total_races") >= min_races)
            .withColumn("avg_points", F.col("total_points") / F.col("total_races"))
            .orderBy(F.col("avg_points").desc()))


def leader_trend(calculated: DataFrame, entity: str = "driver", top_n: int = 10,
                 min_races: int = 50) -> DataFrame:
    """Yearly totals for the all-time leaders (competition rank <= top_n)."""
    key = "driver_id" if entity == "driver" else "team_name"
    leaders = dominance(calculated, entity, min_races)
    leaders = rank_groups(leaders, [F.col("avg_points").desc()]).filter(F.col("rank") <= top_n)
    rows = calculated.join(leaders.select(key), key, "left_semi") if entity == "driver" else \
        calculated.join(leaders.select(key), calculated[key].eqNullSafe(leaders[key]), "left_semi")
    attrs = [F.max("driver_name").alias("driver_name")] if entity == "driver" else []
    agg = rows.groupBy("race_year", key).agg(
        *attrs, F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"))
    return agg.withColumn("avg_points", F.col("total_points") / F.col("total_races"))


def season_comparison(current: DataFrame, races: DataFrame, season_a: int = 2019,
                      season_b: int = 2020) -> DataFrame:
    """Each driver's points and result counts in two seasons side by side."""
    yr = races.select(F.col("raceId").alias("race_id"), F.col("year"))
    rows = lookup(current.select("race_id", "driver_id", "points"), yr, "race_id", "inner")
    rows = rows.filter(F.col("year").isin(season_a, season_b))
    pts = F.col("points").cast("double")
    return rows.groupBy("driver_id").agg(
        F.sum(F.when(F.col("year") == season_a, pts)).alias("points_a"),
        F.sum(F.when(F.col("year") == season_b, pts)).alias("points_b"),
        F.count_if(F.col("year") == season_a).alias("races_a"),
        F.count_if(F.col("year") == season_b).alias("races_b"))


def distinct_per_season(current: DataFrame, races: DataFrame) -> DataFrame:
    """Distinct drivers, teams and races per season."""
    yr = races.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"))
    rows = lookup(current.select("race_id", "driver_id", "constructor_id"), yr, "race_id", "inner")
    return rows.groupBy("race_year").agg(F.count_distinct("driver_id").alias("drivers"),
                                         F.count_distinct("constructor_id").alias("teams"),
                                         F.count_distinct("race_id").alias("races"))


def orphan_results(current: DataFrame, races: DataFrame, drivers: DataFrame,
                   constructors: DataFrame) -> DataFrame:
    """Results whose race, driver or constructor is missing from the dimensions."""
    r = races.select(F.col("raceId").alias("race_id"), F.lit(True).alias("__r")).distinct()
    d = drivers.select(F.col("driverId").alias("driver_id"), F.lit(True).alias("__d")).distinct()
    c = constructors.select(F.col("constructorId").alias("constructor_id"),
                            F.lit(True).alias("__c")).distinct()
    rows = current.select("result_id", "race_id", "driver_id", "constructor_id")
    rows = lookup(lookup(lookup(rows, r, "race_id"), d, "driver_id"), c, "constructor_id")
    flagged = rows.select("result_id", "race_id", "driver_id", "constructor_id",
                          F.col("__r").isNull().alias("missing_race"),
                          F.col("__d").isNull().alias("missing_driver"),
                          F.col("__c").isNull().alias("missing_constructor"))
    return flagged.filter(F.col("missing_race") | F.col("missing_driver") | F.col("missing_constructor"))


def missing_lap_times(current_results: DataFrame, current_laps: DataFrame) -> DataFrame:
    """Expected laps 1..n per (race, driver) that have no lap-time row."""
    expected = (current_results.filter(F.col("laps") >= 1)
                .groupBy("race_id", "driver_id").agg(F.max("laps").alias("laps"))
                .select("race_id", "driver_id", F.explode(F.sequence(F.lit(1), F.col("laps"))).alias("lap")))
    have = current_laps.select("race_id", "driver_id", "lap")
    return expected.join(have, ["race_id", "driver_id", "lap"], "left_anti")


def fastest_laps(current_laps: DataFrame) -> DataFrame:
    """Every lap tied at the fastest time of its race."""
    rows = current_laps.select("race_id", "driver_id", "lap", "milliseconds", "time")
    return rows_at_extreme(rows, "milliseconds", "min", partition=["race_id"])


def lap_stats_by_circuit(current_laps: DataFrame, races: DataFrame) -> DataFrame:
    """Lap count, totals, extremes, mean and race-date span per circuit."""
    rc = races.select(F.col("raceId").alias("race_id"), F.col("circuitId").alias("circuit_id"),
                      F.col("date").alias("race_day"))
    rows = lookup(current_laps.select("race_id", "milliseconds"), rc, "race_id", "inner")
    return rows.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("laps"), F.count_distinct("race_id").alias("races"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.min("milliseconds").alias("min_ms"), F.max("milliseconds").alias("max_ms"),
        F.avg("milliseconds").alias("mean_ms"), F.min("race_day").alias("first_race"),
        F.max("race_day").alias("last_race"))


LAP_TIME_PATTERN = r"^(\d+):(\d{2})\.(\d{3})$"


def parsed_lap_ms(c: str = "time") -> Column:
    """``m:ss.SSS`` as milliseconds; NULL when the text has another form."""
    ok = F.col(c).rlike(LAP_TIME_PATTERN)
    mins = F.regexp_extract(F.col(c), LAP_TIME_PATTERN, 1).try_cast("decimal(38,0)")
    secs = F.regexp_extract(F.col(c), LAP_TIME_PATTERN, 2).cast("int")
    ms = F.regexp_extract(F.col(c), LAP_TIME_PATTERN, 3).cast("int")
    total = ((mins * 60 + secs) * 1000 + ms).try_cast("bigint")
    return F.when(ok, total)


def lap_leaders(laps: DataFrame) -> DataFrame:
    """Who leads each race after every lap, by how much, and where the lead changes.

    A driver counts after a lap only if all laps up to it are there.  Ties go
    to the smallest driver id.
    """
    driven = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    elapsed = (laps.where("lap >= 1").withColumns({"elapsed_ms": F.sum(F.col("milliseconds").cast("long")).over(driven),
                                                  "laps": F.count("milliseconds").over(driven)})
               .where("laps = lap"))
    order = Window.partitionBy("race_id", "lap").orderBy("elapsed_ms", "driver_id")
    leaders = elapsed.withColumns({"place": F.row_number().over(order), "next_ms": F.lead("elapsed_ms").over(order)}).where("place = 1")
    earlier = F.lag("driver_id").over(Window.partitionBy("race_id").orderBy("lap"))
    return leaders.select("race_id", "lap", F.col("driver_id").alias("leader_id"), "elapsed_ms",
                          (F.col("next_ms") - F.col("elapsed_ms")).alias("gap_ms"),
                          F.coalesce(earlier != F.col("driver_id"), F.lit(False)).alias("lead_changed"))


def lap_time_consistency(raw_laps: DataFrame) -> DataFrame:
    """Lap rows whose time text does not match their milliseconds."""
    out = raw_laps.select("raceId", "driverId", "lap", "time", "milliseconds",
                          parsed_lap_ms("time").alias("parsed_ms"))
    bad = (F.col("parsed_ms").isNull() | F.col("milliseconds").isNull()
           | (F.col("parsed_ms") != F.col("milliseconds")))
    return out.filter(bad)


def describe_lap_times(raw_laps: DataFrame) -> DataFrame:
    """Typed statistics of lap, position and milliseconds."""
    return describe(raw_laps, ["lap", "position", "milliseconds"])


def profile_results(raw_results: DataFrame) -> DataFrame:
    """Column profile of the raw results feed."""
    return profile(raw_results)


def driver_metric_correlation(current: DataFrame) -> DataFrame:
    """Pearson matrix over per-driver means of grid, order, points and laps."""
    metrics = ["grid", "position_order", "points", "laps"]
    means = current.groupBy("driver_id").agg(*[F.avg(m).alias(m) for m in metrics])
    return correlation_matrix(means, metrics)


def circuit_search(circuits: DataFrame, pattern: str = "Ring|Raceway",
                   countries: Sequence[str] = ("Germany", "USA")) -> DataFrame:
    """Circuits whose name matches ``pattern``, flagged by country list membership."""
    hits = circuits.filter(F.col("name").rlike(pattern))
    in_list = F.coalesce(F.col("country").isin(list(countries)), F.lit(False))
    return hits.select("circuitId", "name", "country", in_list.alias("in_list"))


def driver_null_cleanup(drivers: DataFrame) -> DataFrame:
    """Drop drivers lacking a birth date or surname, then fill number and code."""
    kept = drivers.filter(F.col("dob").isNotNull() & F.col("name.surname").isNotNull())
    out = kept.select("driverId", "number", "code", F.col("name.surname").alias("surname"), "dob")
    return out.fillna({"number": 0, "code": "UNK"})


def rescore_top_ten(current: DataFrame) -> DataFrame:
    """Top-ten finishes get 11 minus position as points; other rows unchanged."""
    rows = current.select("result_id", "race_id", "driver_id", "position", "points")
    return changes.update_where(rows, F.col("position") <= 10,
                                {"points": F.lit(11) - F.col("position")})


def delete_beyond_top_ten(current: DataFrame) -> DataFrame:
    """Remove results placed beyond tenth; unknown positions stay."""
    rows = current.select("result_id", "race_id", "driver_id", "position", "points")
    return changes.delete_where(rows, F.col("position") > 10)


def results_duplicate_keys(current: DataFrame) -> DataFrame:
    """(race, driver) pairs held by more than one processed result."""
    from lakeforge.operators.aggregates import duplicate_keys
    return duplicate_keys(current, ["race_id", "driver_id"])


def results_partition_counts(current: DataFrame) -> DataFrame:
    """Rows per race partition of the processed results."""
    from lakeforge.operators.aggregates import partition_counts
    return partition_counts(current, "race_id")
