"""Weather-response jobs: validation, parsing, daily rows, audits, request planning and keyed ingest."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from meteovisit.operators import payloads as pl
from meteovisit.operators.upsert import upsert
from meteovisit.sources.archive import AnswerStore, Archive, ask_until_valid, recorded_archive
from meteovisit.sources.tables import LandingTables
from meteovisit.sources.warehouse import Published, Warehouse


def validate_weather_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unusable responses with their reason; written to audit.payload_quarantine."""
    bad = pl.validate_weather_payloads(LandingTables(spark, source_dir).weather_payloads)
    p = Warehouse(spark).publish_table(bad, "audit", "payload_quarantine")
    return p.read(spark)


def parse_hourly_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid responses with typed hourly arrays, one row per payload_id."""
    return pl.parse_hourly_payloads(LandingTables(spark, source_dir).weather_payloads)


def summarise_daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily weather per location-day from its latest valid response."""
    return pl.summarise_daily_weather(LandingTables(spark, source_dir).weather_payloads)


def hourly_weather_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly weather per location from the latest valid response of each location-day."""
    return pl.hourly_weather_series(LandingTables(spark, source_dir).weather_payloads)


def refetch_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location-days whose weather changed between the first and the latest valid response."""
    return pl.refetch_corrections(LandingTables(spark, source_dir).weather_payloads)


def late_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late responses arrive after the day they describe, per location and year."""
    return pl.late_payloads(LandingTables(spark, source_dir).weather_payloads)


def payload_fetch_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per location: responses, unusable, re-fetched and repeated deliveries."""
    return pl.payload_fetch_audit(LandingTables(spark, source_dir).weather_payloads)


def plan_weather_requests(spark: SparkSession, source_dir: str, start: str, end: str) -> DataFrame:
    """Archive requests covering each location's wanted range within [start, end]."""
    return pl.plan_weather_requests(LandingTables(spark, source_dir).locations, start, end)


def plan_missing_weather_requests(spark: SparkSession, source_dir: str, start: str, end: str) -> DataFrame:
    """Planned requests still lacking a valid stored response: what a resumed backfill must fetch."""
    t = LandingTables(spark, source_dir)
    return pl.plan_missing_weather_requests(pl.plan_weather_requests(t.locations, start, end), t.weather_payloads)


def load_weather(payloads: DataFrame, locations: DataFrame, target: DataFrame, wh: Warehouse) -> Published:
    """Upsert the daily rows of all valid responses into ``target``; published as staging.weather_daily.

    Bodies are parsed once, into staging.weather_responses; unusable
    responses go from there to audit.payload_quarantine and replace nothing.
    """
    return load_responses(pl.reduce_responses(payloads), locations, target, wh)


def load_responses(reduced: DataFrame, locations: DataFrame, target: DataFrame, wh: Warehouse) -> Published:
    """:func:`load_weather` for responses that are already reduced to their reason or their day's measures."""
    responses = wh.publish_table(reduced, "staging", "weather_responses").read(wh.spark)
    wh.publish_table(pl.unusable_responses(responses), "audit", "payload_quarantine")
    daily = pl.latest_days(responses.where("reason IS NULL"))
    batch = daily.join(locations.select("location_id", "region"), "location_id").select("region", "dt", *pl.DAILY_MEASURES)
    stored = wh.publish_table(batch, "staging", "weather_batch").read(wh.spark)
    return wh.publish_table(upsert(target, stored, ["region", "dt"]), "staging", "weather_daily")


def ingest_weather_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turn raw responses into daily rows and upsert them into staging.weather_daily on (region, dt)."""
    t = LandingTables(spark, source_dir)
    return load_weather(t.weather_payloads, t.locations, t.weather_daily, Warehouse(spark)).read(spark)


def backfill_weather(spark: SparkSession, source_dir: str, start: str = "2015-01-01", end: str = "2024-12-31",
                     archive: Archive | None = None, months_at_once: int = 1200) -> DataFrame:
    """Ask the archive for every wanted day without a valid response, store all answers and load old and new together.

    Without ``archive`` the recorded answers of the landing folder
    (archive_answers) stand for it.  Answers last in the warehouse, apart for
    each landing folder, so a later run asks only for what is still missing;
    for a live archive, set ``months_at_once`` to 1 to keep each month as it
    ends.  Requests left without a valid answer go to
    audit.unanswered_requests and stop nothing.
    """
    t, wh = LandingTables(spark, source_dir), Warehouse(spark)
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    store = AnswerStore(spark, f"{wh.root}/raw/archive_answers/{source}")
    # the old bodies are parsed here only: for the days that they settle and for the load at the end
    responses = wh.publish_table(pl.reduce_responses(t.weather_payloads), "staging", "weather_responses").read(spark)
    planned = pl.plan_weather_requests(t.locations, start, end).join(responses.where("reason IS NULL"), pl.DAY_KEY, "left_anti")
    planned = wh.publish_table(planned, "staging", "missing_requests").read(spark)
    missing = lambda: pl.plan_missing_weather_requests(planned, store.read())
    ask_until_valid(missing, store, archive or recorded_archive(t.archive_answers), months_at_once=months_at_once)
    wh.publish_table(missing(), "audit", "unanswered_requests")
    answers = pl.reduce_responses(store.read())
    return load_responses(responses.unionByName(answers), t.locations, t.weather_daily, wh).read(spark)
