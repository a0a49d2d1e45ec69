"""Raw hourly weather responses: validation, parsing, daily reduction and fetch audits.

The response body is the widest column by far, so every job parses and
reduces it inside the scan stage and only small per-response rows reach a
shuffle.  Responses may arrive twice (same ``payload_id``) and a day may be
fetched again later with corrected values; the latest valid response of a
location-day (by ``fetched_at``, then ``payload_id``) is the one that counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteovisit.functions.calendar import utc_date
from meteovisit.functions.payloads import (
    DAILY_MEASURES,
    HOURLY_VARIABLES,
    daily_summary,
    failure_reason,
    hour_records,
    hour_timestamp,
    is_valid,
    read_response,
)
from meteovisit.operators.dedup import latest_per_key

DAY_KEY = ["location_id", "start_date"]


def latest_first():
    """Newest response first: by fetched_at, then payload_id."""
    return [F.col("fetched_at").desc(), F.col("payload_id").desc()]

PAYLOAD_HEAD = ["payload_id", "location_id", "start_date", "fetched_at"]
DAY_MS = 86_400_000_000  # microseconds per day


def _day_text():
    return F.col("start_date").cast("string")


def validate_weather_payloads(payloads: DataFrame) -> DataFrame:
    """One row per failing ``payload_id`` with the first failing reason; the body is never shuffled."""
    return unusable_responses(payloads.select(
        *PAYLOAD_HEAD, "http_status", failure_reason(F.col("http_status"), F.col("body")).alias("reason")))


def unusable_responses(judged: DataFrame) -> DataFrame:
    """The rows with a ``reason``, one per ``payload_id``."""
    return judged.filter(F.col("reason").isNotNull()).select(*PAYLOAD_HEAD, "http_status", "reason").dropDuplicates(["payload_id"])


def valid_responses(payloads: DataFrame) -> DataFrame:
    """Valid responses with their hourly arrays in ``h``.

    The arrays come out of a generator, which Spark runs once per row; a
    filter on a computed column would make it parse each body twice.
    """
    valid = F.filter(F.array(read_response(F.col("http_status"), F.col("body"))), lambda r: r["reason"].isNull())
    return payloads.select(*PAYLOAD_HEAD, F.explode(F.transform(valid, lambda r: r["hourly"])).alias("h"))


def parse_hourly_payloads(payloads: DataFrame) -> DataFrame:
    """Each valid response (one row per payload_id) with its five typed hourly arrays."""
    return valid_responses(payloads).select(*PAYLOAD_HEAD, "h.*").dropDuplicates(["payload_id"])


def reduce_responses(payloads: DataFrame) -> DataFrame:
    """Every response as a narrow row: the reason why it can't be used, or its day's six measures.

    A load stores this once and takes both its quarantine and its daily rows
    from it, so the bodies are read and parsed a single time.
    """
    def reduced(response):
        return F.struct(response["reason"].alias("reason"), F.when(response["reason"].isNull(), daily_summary(response["hourly"], _day_text())).alias("day"))

    read = F.array(read_response(F.col("http_status"), F.col("body")))
    return payloads.select(*PAYLOAD_HEAD, "http_status", F.explode(F.transform(read, reduced)).alias("r")).select(
        *PAYLOAD_HEAD, "http_status", "r.reason", "r.day.*")


def daily_candidates(payloads: DataFrame, span_days: int = 1) -> DataFrame:
    """Every valid response reduced to its day's six measures (bodies are never shuffled)."""
    days = valid_responses(payloads).select(*PAYLOAD_HEAD, daily_summary(F.col("h"), _day_text(), span_days).alias("day"))
    return days.select(*PAYLOAD_HEAD, "day.*")


def latest_days(candidates: DataFrame) -> DataFrame:
    """One row of daily measures per location-day, from its latest response."""
    latest = latest_per_key(candidates, DAY_KEY, latest_first())
    return latest.select("location_id", F.col("start_date").alias("dt"), *DAILY_MEASURES)


def summarise_daily_weather(payloads: DataFrame, span_days: int = 1) -> DataFrame:
    """One row of daily measures per location-day, from its latest valid response.

    ``span_days=2`` reduces the whole two-day response instead of the day.
    """
    return latest_days(daily_candidates(payloads, span_days))


def hourly_weather_series(payloads: DataFrame) -> DataFrame:
    """One row per location and hour of the day, from the latest valid response of each location-day.

    Only the hours of the requested day are kept before the shuffle that
    picks the latest response.
    """
    # hour texts become timestamps before the shuffle that picks the latest response
    hours = valid_responses(payloads).select(
        *PAYLOAD_HEAD,
        F.transform(
            hour_records(F.col("h"), _day_text()),
            lambda r: F.struct(
                hour_timestamp(r.getField("time")).alias("obs_time"), *[r.getField(v).alias(v) for v in HOURLY_VARIABLES]
            ),
        ).alias("hours"),
    )
    latest = latest_per_key(hours, DAY_KEY, latest_first())
    exploded = latest.select("location_id", F.explode("hours").alias("r"))
    return exploded.select("location_id", "r.obs_time", *[F.col(f"r.{v}").alias(v) for v in HOURLY_VARIABLES])


def refetch_corrections(payloads: DataFrame) -> DataFrame:
    """Location-days whose daily weather changed between the first and the latest valid response."""
    cands = daily_candidates(payloads)
    order = F.struct("fetched_at", "payload_id")
    value = F.struct("fetched_at", *DAILY_MEASURES)
    grouped = cands.groupBy(*DAY_KEY).agg(
        F.count_distinct("payload_id").alias("n_payloads"),
        F.min_by(value, order).alias("first"),
        F.max_by(value, order).alias("last"),
    )
    changed = None
    for m in DAILY_MEASURES:
        diff = ~F.col(f"first.{m}").eqNullSafe(F.col(f"last.{m}"))
        changed = diff if changed is None else (changed | diff)
    return grouped.filter((F.col("n_payloads") >= 2) & changed).select(
        "location_id",
        F.col("start_date").alias("dt"),
        "n_payloads",
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("first.avg_temp_c").alias("avg_temp_first"),
        F.col("last.avg_temp_c").alias("avg_temp_last"),
        F.col("first.precipitation_mm").alias("precip_first"),
        F.col("last.precipitation_mm").alias("precip_last"),
    )


def lag_days():
    """Whole days from the requested day's midnight UTC to the fetch, rounded down."""
    lag_us = F.unix_micros("fetched_at") - F.unix_date("start_date").cast("long") * F.lit(DAY_MS)
    return F.floor(lag_us / F.lit(DAY_MS)).cast("int")


def distinct_payloads(payloads: DataFrame, *extra) -> DataFrame:
    """One narrow row per payload_id (copies are identical, so any survivor will do)."""
    return payloads.select(*PAYLOAD_HEAD, *extra).dropDuplicates(["payload_id"])


def late_payloads(payloads: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per location and year of the requested day: responses, late responses and the longest delay."""
    d = distinct_payloads(payloads).withColumn("lag_days", lag_days())
    return d.groupBy("location_id", F.year("start_date").alias("year")).agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(F.col("lag_days") >= late_after_days).alias("late_payloads"),
        F.max("lag_days").alias("max_lag_days"),
    )


def payload_fetch_audit(payloads: DataFrame) -> DataFrame:
    """Per location: responses, days, re-fetched days, unusable responses, repeated rows, first and last fetch.

    Three partial aggregates (payload, day, location) keep every shuffle
    small even when one location holds a large share of the responses.
    """
    per_payload = payloads.select(
        *PAYLOAD_HEAD, failure_reason(F.col("http_status"), F.col("body")).isNotNull().alias("invalid")
    ).groupBy("location_id", "start_date", "payload_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("invalid").alias("invalid"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    per_day = per_payload.groupBy("location_id", "start_date").agg(
        F.count(F.lit(1)).alias("ids"),
        F.sum("rows").alias("rows"),
        F.count_if("invalid").alias("invalid"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    )
    return per_day.groupBy("location_id").agg(
        F.sum("ids").cast("bigint").alias("payloads"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("ids") > 1).alias("refetched_days"),
        F.sum("invalid").cast("bigint").alias("invalid_payloads"),
        (F.sum("rows") - F.sum("ids")).cast("bigint").alias("duplicate_rows"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    )


def fetch_error_rates(payloads: DataFrame) -> DataFrame:
    """Per location and UTC fetch day: distinct responses, unusable ones and their share."""
    d = payloads.select(
        "payload_id",
        "location_id",
        utc_date(F.col("fetched_at")).alias("fetch_date"),
        failure_reason(F.col("http_status"), F.col("body")).isNotNull().alias("invalid"),
    ).dropDuplicates(["payload_id"])
    return error_rate_totals(d)


def error_rate_totals(distinct_rows: DataFrame) -> DataFrame:
    g = distinct_rows.groupBy("location_id", "fetch_date").agg(
        F.count(F.lit(1)).alias("payloads"), F.count_if("invalid").alias("invalid")
    )
    return g.withColumn("error_rate", F.col("invalid") / F.col("payloads"))


# ------------------------------------------------------------------ requests
REQUEST_VARIABLES = ",".join(HOURLY_VARIABLES)
REQUEST_TIMEZONE = "UTC"


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def plan_weather_requests(locations: DataFrame, start, end) -> DataFrame:
    """One archive request per location and day of its wanted range clipped to [start, end].

    Each request asks for the day and the next one.  A NULL ``weather_end``
    means open-ended.  ``start > end`` gives no rows.
    """
    start, end = _as_date(start), _as_date(end)
    lo = F.greatest(F.lit(start), F.col("weather_start"))
    hi = F.least(F.lit(end), F.coalesce(F.col("weather_end"), F.lit(end)))
    spans = locations.filter(F.lit(start <= end)).select("location_id", "latitude", "longitude", lo.alias("lo"), hi.alias("hi")).filter(
        F.col("lo") <= F.col("hi")
    )
    days = spans.select(
        "location_id", "latitude", "longitude", F.explode(F.sequence("lo", "hi")).alias("start_date")
    )
    return days.select(
        "location_id",
        "start_date",
        F.date_add("start_date", 1).alias("end_date"),
        "latitude",
        "longitude",
        F.lit(REQUEST_VARIABLES).alias("variables"),
        F.lit(REQUEST_TIMEZONE).alias("timezone"),
    )


def plan_missing_weather_requests(plan: DataFrame, payloads: DataFrame) -> DataFrame:
    """Planned requests that still have no valid stored response for the same location and day."""
    done = payloads.filter(is_valid(F.col("http_status"), F.col("body"))).select(*DAY_KEY)
    return plan.join(done, DAY_KEY, "left_anti")
