"""Racing jobs over a folder of feed tables (``<name>.parquet``).

Each function takes ``(spark, tables_dir)`` and returns the job's result as
a DataFrame.  Jobs whose input is "the processed results" use
:func:`lakeforge.plans.racing.current_state`, which equals the table left by
applying every delivery in order; jobs whose definition involves the order
of deliveries (merges with created/updated times, per-season refresh) run
the deliveries one by one with :class:`DeliveryRunner`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.plans import racing
from lakeforge.plans.racing_jobs import DeliveryRunner
from lakeforge.session import work_dir
from lakeforge.sources.tables import table


#: The presentation table without its load time (DuckDB SQL over the feeds).
RACE_RESULTS_WITHOUT_LOAD_TIME_SQL = """
WITH cur AS ({current_results})
SELECT c.raceId AS race_id, c.driverId AS driver_id, r.year AS race_year, r.name AS race_name,
       TRY_STRPTIME(strftime(r.date, '%Y-%m-%d') || ' ' || r.time, '%Y-%m-%d %H:%M:%S') AS race_date,
       ci.location AS circuit_location, d.name.forename || ' ' || d.name.surname AS driver_name,
       d.number AS driver_number, d.nationality AS driver_nationality, k.name AS team, c.grid,
       c.fastestLap AS fastest_lap, c.time AS race_time, c.points, c.position, c.file_date
FROM cur c
JOIN races r ON c.raceId = r.raceId
JOIN circuits ci ON r.circuitId = ci.circuitId
JOIN drivers d ON c.driverId = d.driverId
JOIN constructors k ON c.constructorId = k.constructorId
QUALIFY row_number() OVER (PARTITION BY c.raceId, c.driverId ORDER BY c.file_date DESC, c.resultId DESC) = 1
"""


def _current(spark: SparkSession, tables_dir: str, feed: str = "results",
             keep: list[str] | None = None) -> DataFrame:
    return racing.current_state(table(spark, tables_dir, feed), feed, keep)


def _runner(spark: SparkSession, tables_dir: str, name: str, stages) -> DeliveryRunner:
    return DeliveryRunner(spark, work_dir(spark, name), table(spark, tables_dir, "races"),
                          table(spark, tables_dir, "circuits"), table(spark, tables_dir, "drivers"),
                          table(spark, tables_dir, "constructors"), stages)


def race_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presentation table merged per delivery on race and driver."""
    runner = _runner(spark, tables_dir, "race-results", ["race_results"])
    runner.run(table(spark, tables_dir, "results"))
    return runner.table("race_results").select(*racing.RACE_RESULTS_COLUMNS)


def driver_standings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver standings refreshed per delivery for the seasons it touches."""
    runner = _runner(spark, tables_dir, "standings", ["driver_standings"])
    runner.run(table(spark, tables_dir, "results"))
    return runner.table("driver_standings").select(*racing.standings_columns("driver"))


def constructor_standings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team standings refreshed per delivery for the seasons it touches."""
    runner = _runner(spark, tables_dir, "standings", ["constructor_standings"])
    runner.run(table(spark, tables_dir, "results"))
    return runner.table("constructor_standings").select(*racing.standings_columns("team"))


def driver_standings_recompute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver standings by a full recompute (what the per-delivery refresh converges to)."""
    dims = racing.dimension_frames(table(spark, tables_dir, "races"),
                                   table(spark, tables_dir, "circuits"),
                                   table(spark, tables_dir, "drivers"),
                                   table(spark, tables_dir, "constructors"))
    rr = racing.race_results(_current(spark, tables_dir), dims)
    return racing.standings(rr, "driver").select(*racing.standings_columns("driver"))


def calculated_race_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-ten finishes scored 11 minus position, merged per delivery."""
    runner = _runner(spark, tables_dir, "calculated", ["calculated"])
    runner.run(table(spark, tables_dir, "results"))
    return runner.table("calculated_race_results").select(*racing.CALCULATED_COLUMNS)


def _calculated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored finishes that all deliveries leave, in one pass."""
    dims = racing.dimension_frames(*[table(spark, tables_dir, x) for x in ("races", "circuits", "drivers", "constructors")])
    return racing.scored_results(table(spark, tables_dir, "results"), dims)


def dominant_drivers_job(spark: SparkSession, tables_dir: str, min_races: int = 50,
                         years: tuple[int, int] | None = None) -> DataFrame:
    """Drivers by average calculated points, with a minimum race count and optional year range."""
    return racing.dominance(_calculated(spark, tables_dir), "driver", min_races, years)


def dominant_teams_job(spark: SparkSession, tables_dir: str, min_races: int = 100,
                       years: tuple[int, int] | None = None) -> DataFrame:
    """Teams by average calculated points, with a minimum row count and optional year range."""
    return racing.dominance(_calculated(spark, tables_dir), "team", min_races, years)


def dominant_driver_trend_job(spark: SparkSession, tables_dir: str, top_n: int = 10,
                              min_races: int = 50) -> DataFrame:
    """Yearly totals of the all-time top drivers."""
    out = racing.leader_trend(_calculated(spark, tables_dir), "driver", top_n, min_races)
    return out.select("race_year", "driver_id", "driver_name", "total_races", "total_points",
                      "avg_points")


def dominant_team_trend_job(spark: SparkSession, tables_dir: str, top_n: int = 5,
                            min_races: int = 100) -> DataFrame:
    """Yearly totals of the all-time top teams."""
    out = racing.leader_trend(_calculated(spark, tables_dir), "team", top_n, min_races)
    return out.select("race_year", "team_name", "total_races", "total_points", "avg_points")


def season_comparison_job(spark: SparkSession, tables_dir: str, season_a: int = 2019,
                          season_b: int = 2020) -> DataFrame:
    """Each driver's points and result counts in two seasons."""
    return racing.season_comparison(_current(spark, tables_dir, keep=["points"]), table(spark, tables_dir, "races"),
                                    season_a, season_b)


def distinct_drivers_per_season_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct drivers, teams and races per season."""
    return racing.distinct_per_season(_current(spark, tables_dir, keep=["constructor_id"]), table(spark, tables_dir, "races"))


def quarantine(bad: DataFrame, path: str) -> DataFrame:
    """Write rows that failed a check to a table of their own, and return them from there."""
    bad.write.mode("errorifexists").parquet(path)
    return bad.sparkSession.read.schema(bad.schema).parquet(path)


def orphan_results_job(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Processed results whose race, driver or constructor is missing, set apart in a quarantine table.

    Without ``quarantine_path``, the table gets a fresh folder in the shared work folder.
    """
    orphans = racing.orphan_results(_current(spark, tables_dir, keep=["constructor_id"]), table(spark, tables_dir, "races"),
                                    table(spark, tables_dir, "drivers"),
                                    table(spark, tables_dir, "constructors"))
    return quarantine(orphans, quarantine_path or work_dir(spark, "quarantine-orphan-results"))


def missing_lap_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laps a result says were driven but that have no lap time."""
    return racing.missing_lap_times(_current(spark, tables_dir, keep=["laps"]),
                                    _current(spark, tables_dir, "lap_times", keep=[]))


def race_lap_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leader, gap and change of lead after every lap of every race."""
    return racing.lap_leaders(_current(spark, tables_dir, "lap_times", keep=["milliseconds"]))


def fastest_laps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lap tied at its race's fastest time."""
    return racing.fastest_laps(_current(spark, tables_dir, "lap_times", keep=["milliseconds", "time"]))


def lap_stats_by_circuit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lap counts, totals, extremes, mean and date span per circuit."""
    return racing.lap_stats_by_circuit(_current(spark, tables_dir, "lap_times",
                                                keep=["milliseconds", "time"]),
                                       table(spark, tables_dir, "races"))


def lap_time_consistency_job(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Raw lap rows whose time text disagrees with their milliseconds, set apart in a quarantine table.

    Without ``quarantine_path``, the table gets a fresh folder in the shared work folder.
    """
    return quarantine(racing.lap_time_consistency(table(spark, tables_dir, "lap_times")),
                      quarantine_path or work_dir(spark, "quarantine-lap-times"))


def describe_lap_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed summary statistics of the raw lap times."""
    return racing.describe_lap_times(table(spark, tables_dir, "lap_times"))


def profile_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile of the raw results feed."""
    return racing.profile_results(table(spark, tables_dir, "results"))


def driver_metric_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation matrix of per-driver mean grid, order, points and laps."""
    return racing.driver_metric_correlation(
        _current(spark, tables_dir, keep=["grid", "position_order", "points", "laps"]))


def circuit_search_job(spark: SparkSession, tables_dir: str, pattern: str = "Ring|Raceway",
                       countries=("Germany", "USA")) -> DataFrame:
    """Circuits matching a name pattern, flagged by a country list."""
    return racing.circuit_search(table(spark, tables_dir, "circuits"), pattern, countries)


def driver_null_cleanup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers with birth date and surname, missing number and code filled."""
    return racing.driver_null_cleanup(table(spark, tables_dir, "drivers"))


def rescore_top_ten_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed results with top-ten points rescored as 11 minus position."""
    return racing.rescore_top_ten(_current(spark, tables_dir, keep=["position", "points"]))


def delete_beyond_top_ten_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed results without rows placed beyond tenth."""
    return racing.delete_beyond_top_ten(_current(spark, tables_dir, keep=["position", "points"]))


def results_duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate (race, driver) pairs in the processed results."""
    return racing.results_duplicate_keys(_current(spark, tables_dir, keep=[]))


def results_partition_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per race of the processed results."""
    return racing.results_partition_counts(_current(spark, tables_dir, keep=[]))


def ingest_results_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed results table, computed in one pass (no files involved)."""
    return _current(spark, tables_dir).select(*racing.RESULTS_COLUMNS)


def layer_normalize_races_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze to silver (dates as text) to gold (split camel-case names)."""
    from lakeforge.plans.layers import promote_layer
    from lakeforge.operators.relational import normalize_dates, normalize_names
    root = work_dir(spark, "layers")
    bronze = f"{root}/bronze"
    table(spark, tables_dir, "races").write.parquet(f"{bronze}/races")
    promote_layer(spark, bronze, f"{root}/silver", ["races"], normalize_dates)
    promote_layer(spark, f"{root}/silver", f"{root}/gold", ["races"], normalize_names)
    return spark.read.parquet(f"{root}/gold/races")


def evolve_driver_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append rows carrying a new column; the stored schema widens on append."""
    drivers = table(spark, tables_dir, "drivers")
    path = work_dir(spark, "evolve") + "/drivers"
    existing = drivers.filter(F.pmod("driverId", F.lit(2)) == 1).select("driverId", "driverRef", "dob")
    incoming = drivers.filter(F.pmod("driverId", F.lit(2)) == 0).select("driverId", "driverRef", "dob",
                                                                "nationality")
    existing.write.mode("overwrite").parquet(path)
    incoming.write.mode("append").option("mergeSchema", True).parquet(path)
    return spark.read.option("mergeSchema", True).parquet(path).select(
        "driverId", "driverRef", "dob", "nationality")


def three_day_driver_merge_job(spark: SparkSession, tables_dir: str, t1: str = "2024-01-01 00:00:00",
                               t2: str = "2024-01-02 00:00:00",
                               t3: str = "2024-01-03 00:00:00") -> DataFrame:
    """Merge three overlapping daily driver extracts with created/updated times."""
    from lakeforge.plans.history import three_day_merge
    return three_day_merge(spark, table(spark, tables_dir, "drivers"), [t1, t2, t3])
