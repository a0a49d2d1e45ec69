"""Core and mart jobs: cleaning, monthly rollup, facts, dimensions, checks and publishing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from meteovisit.operators import cleaning, dims, quality, rollups
from meteovisit.sources.tables import LandingTables
from meteovisit.sources.warehouse import Warehouse, rows_written_frame

log = logging.getLogger(__name__)


class QualityCheckError(RuntimeError):
    """Raised after publishing when a data check fails; carries the verdict rows."""

    def __init__(self, failures: list[tuple[str, int]]):
        self.failures = failures
        names = ", ".join(f"{name} ({n} failures)" for name, n in failures)
        super().__init__(f"data checks failed: {names}")


# ------------------------------------------------------------------ frames
def weather_clean_frame(t: LandingTables) -> DataFrame:
    return cleaning.clean_weather_daily(t.weather_daily)


def tourism_clean_frame(t: LandingTables, default_region: str = cleaning.DEFAULT_REGION) -> DataFrame:
    return cleaning.clean_tourism_monthly(t.tourism_monthly, default_region)


def weather_monthly_frame(t: LandingTables) -> DataFrame:
    return rollups.weather_monthly(weather_clean_frame(t))


def core_fact_frame(t: LandingTables, default_region: str = cleaning.DEFAULT_REGION) -> DataFrame:
    return rollups.core_fact(tourism_clean_frame(t, default_region), weather_monthly_frame(t))


def mart_fact_frame(t: LandingTables) -> DataFrame:
    return rollups.mart_fact(core_fact_frame(t))


# -------------------------------------------------------------------- jobs
def clean_weather_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging daily weather -> core.weather_daily_clean (replaced whole); returns the published rows."""
    wh = Warehouse(spark)
    p = wh.publish_table(weather_clean_frame(LandingTables(spark, source_dir)), "core", "weather_daily_clean")
    return p.read(spark)


def clean_tourism_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging visitor counts -> core.tourism_monthly_clean (replaced whole); returns the published rows."""
    wh = Warehouse(spark)
    p = wh.publish_table(tourism_clean_frame(LandingTables(spark, source_dir)), "core", "tourism_monthly_clean")
    return p.read(spark)


def weather_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean daily weather rolled up to one row per region and month."""
    return weather_monthly_frame(LandingTables(spark, source_dir))


def build_core_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """core.fact_tourism_weather: clean visitor months with their monthly weather, gender counts and shares."""
    wh = Warehouse(spark)
    p = wh.publish_table(core_fact_frame(LandingTables(spark, source_dir)), "core", "fact_tourism_weather")
    log.info("core.fact_tourism_weather: %d rows written", p.rows)
    return p.read(spark)


def mart_fact_tourism_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship mart fact: visitors and weather per region and month (marts.fact_tourism_weather)."""
    wh = Warehouse(spark)
    p = wh.publish_table(mart_fact_frame(LandingTables(spark, source_dir)), "marts", "fact_tourism_weather")
    return p.read(spark)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """marts.dim_date: every month of the mart fact's span with year, name, number and season."""
    wh = Warehouse(spark)
    p = wh.publish_table(dims.dim_date(mart_fact_frame(LandingTables(spark, source_dir))), "marts", "dim_date")
    return p.read(spark)


def dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """marts.dim_region: the distinct regions of the mart fact."""
    wh = Warehouse(spark)
    p = wh.publish_table(dims.dim_region(mart_fact_frame(LandingTables(spark, source_dir))), "marts", "dim_region")
    return p.read(spark)


def dim_weather_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """marts.dim_weather_bins: the hand-kept temperature bins, unchanged."""
    wh = Warehouse(spark)
    p = wh.publish_table(dims.dim_weather_bins(LandingTables(spark, source_dir).weather_bins), "marts", "dim_weather_bins")
    return p.read(spark)


# ------------------------------------------------------------ quality jobs
def _mart_frames(t: LandingTables):
    fact = mart_fact_frame(t)
    return fact, dims.dim_date(fact), dims.dim_region(fact), dims.dim_weather_bins(t.weather_bins)


def null_key_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart fact rows with a NULL month or region, one row per NULL column."""
    fact, _, _, _ = _mart_frames(LandingTables(spark, source_dir))
    return quality.null_key_rows(fact)


def duplicate_key_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated key values in dim_region, dim_date and dim_weather_bins."""
    _, d_date, d_region, d_bins = _mart_frames(LandingTables(spark, source_dir))
    return quality.duplicate_key_values(d_region, d_date, d_bins)


def orphan_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart fact rows whose month or region is missing from its dimension."""
    fact, d_date, d_region, _ = _mart_frames(LandingTables(spark, source_dir))
    return quality.orphan_fact_rows(fact, d_date, d_region)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts of the ten data checks on the marts, stored as audit.quality_report."""
    fact, d_date, d_region, d_bins = _mart_frames(LandingTables(spark, source_dir))
    report = quality.quality_report(fact, d_date, d_region, d_bins)
    p = Warehouse(spark).publish_table(report, "audit", "quality_report")
    return p.read(spark)


# ------------------------------------------------------------ publishing
STAGING_VIEWS = {
    "stg_weather": (
        "SELECT region, dt, avg_temp_c, min_temp_c, max_temp_c, humidity_avg, wind_speed_avg_ms, "
        "precipitation_mm, month_start, temp_bucket FROM core.weather_daily_clean"
    ),
    "stg_tourism": "SELECT month_start, region, tourists_total, year, month FROM core.tourism_monthly_clean",
    "int_tourism": "SELECT month_start, region, tourists_total, year, month FROM core.stg_tourism",
    "int_weather_monthly": (
        "SELECT region, month_start, avg(avg_temp_c) AS avg_temp_c, avg(humidity_avg) AS humidity_avg, "
        "avg(wind_speed_avg_ms) AS wind_speed_avg_ms, sum(precipitation_mm) AS precipitation_mm_sum "
        "FROM core.stg_weather GROUP BY region, month_start"
    ),
}


def publish_core_tables(spark: SparkSession, t: LandingTables, wh: Warehouse):
    """Write the two clean tables and the core fact; the fact reads the freshly published clean tables."""
    published = [
        wh.publish_table(weather_clean_frame(t), "core", "weather_daily_clean"),
        wh.publish_table(tourism_clean_frame(t), "core", "tourism_monthly_clean"),
    ]
    weather = published[0].read(spark)
    tourism = published[1].read(spark)
    fact = rollups.core_fact(tourism, rollups.weather_monthly(weather))
    published.append(wh.publish_table(fact, "core", "fact_tourism_weather"))
    return published


def publish_marts(spark: SparkSession, t: LandingTables, wh: Warehouse, fail_on_check: bool = True):
    """Views, mart fact and three dimensions, then the ten checks.

    Returns ``(published, report_location)``.  With ``fail_on_check`` a
    failing check raises :class:`QualityCheckError` after everything is
    published, naming the failed checks.
    """
    published = [wh.publish_view(sql, "core", name) for name, sql in STAGING_VIEWS.items()]
    # the mart fact reads the views, as the published layer promises
    fact = (
        spark.table("core.int_tourism")
        .join(spark.table("core.int_weather_monthly"), ["region", "month_start"], "left")
        .select(*rollups.MART_FACT_COLUMNS)
    )
    p_fact = wh.publish_table(fact, "marts", "fact_tourism_weather")
    fact = p_fact.read(spark)
    p_date = wh.publish_table(dims.dim_date(fact), "marts", "dim_date")
    p_region = wh.publish_table(dims.dim_region(fact), "marts", "dim_region")
    p_bins = wh.publish_table(dims.dim_weather_bins(t.weather_bins), "marts", "dim_weather_bins")
    published += [p_fact, p_date, p_region, p_bins]
    report = quality.quality_report(
        fact,
        p_date.read(spark),
        p_region.read(spark),
        p_bins.read(spark),
    )
    p_report = wh.publish_table(report, "audit", "quality_report")
    failures = [
        (r["check_name"], int(r["failures"]))
        for r in p_report.read(spark).filter("failures != 0").collect()
    ]
    if failures and fail_on_check:
        raise QualityCheckError(sorted(failures))
    return published, p_report.location


def build_marts(spark: SparkSession, source_dir: str, strict: bool = True) -> DataFrame:
    """Publish the core tables, four views and four mart tables, then run the ten checks.

    Returns ``relation, kind, row_count``.  Verdicts are stored either way;
    with ``strict`` a failed check ends the job in :class:`QualityCheckError`
    after publishing.
    """
    t = LandingTables(spark, source_dir)
    wh = Warehouse(spark)
    publish_core_tables(spark, t, wh)
    published, _ = publish_marts(spark, t, wh, fail_on_check=strict)
    rows = [(p.name, p.kind, int(p.rows)) for p in published]
    return spark.createDataFrame(rows, "relation string, kind string, row_count bigint")


def publish_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the three core and four mart tables, each replaced whole; ``table_name, rows_written``."""
    t = LandingTables(spark, source_dir)
    wh = Warehouse(spark)
    published = publish_core_tables(spark, t, wh)
    fact = rollups.mart_fact(published[2].read(spark))
    p_fact = wh.publish_table(fact, "marts", "fact_tourism_weather")
    fact = p_fact.read(spark)
    published += [
        p_fact,
        wh.publish_table(dims.dim_date(fact), "marts", "dim_date"),
        wh.publish_table(dims.dim_region(fact), "marts", "dim_region"),
        wh.publish_table(dims.dim_weather_bins(t.weather_bins), "marts", "dim_weather_bins"),
    ]
    return rows_written_frame(spark, published)
