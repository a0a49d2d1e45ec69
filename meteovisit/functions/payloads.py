"""Hourly weather responses: validity, fixed-schema parsing and reduction to one day.

A response body looks like ``{"latitude": .., "hourly": {"time": [..],
"temperature_2m": [..], "relative_humidity_2m": [..], "wind_speed_10m": [..],
"precipitation": [..]}}``.  Everything here is a native Spark expression, so
bodies are parsed and reduced inside the scan stage and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteovisit.functions.text import bind

# Hourly variables requested from the archive, in request order.
HOURLY_VARIABLES = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation"]

# The part of a body that is read as typed arrays; ``odd`` holds the body if a value has another type.
HOURLY_SCHEMA = f"hourly struct<time: array<string>, {', '.join(f'{v}: array<double>' for v in HOURLY_VARIABLES)}>, odd string"

# Reasons a response cannot be used, in the order they are tested.
FAILURE_REASONS = ["http_error", "no_body", "bad_json", "error_body"]


def parse_body(body: Column) -> Column:
    """The body as VARIANT inside an array, or NULL if it is anything but one JSON value.

    Spark's parser stops after the first value.  In an array, text behind it
    is an error and a second value shows as a second element.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    return bind(parsed, lambda v: F.when(F.try_variant_get(v, "$[1]", "variant").isNull(), v))


def _body_reason(parsed: Column) -> Column:
    keys = F.map_keys(F.try_variant_get(parsed, "$[0]", "map<string,variant>"))
    return bind(keys, lambda k: F.when(k.isNull(), "bad_json").when(F.array_contains(k, "error"), "error_body"))


def _reason(http_status: Column, body: Column, parsed: Column) -> Column:
    return F.when(http_status != 200, "http_error").when(body.isNull(), "no_body").otherwise(_body_reason(parsed))


def _cast_hourly(parsed: Column) -> Column:
    """The hourly arrays cast value by value, for bodies that hold other types than expected."""
    def member(name: str, kind: str) -> Column:
        found = F.try_variant_get(parsed, f"$[0].hourly.{name}", f"array<{kind}>")
        return F.coalesce(found, F.array().cast(f"array<{kind}>")).alias(name)

    return F.struct(member("time", "string"), *[member(v, "double") for v in HOURLY_VARIABLES])


def _hourly(parsed: Column, body: Column) -> Column:
    """The five hourly arrays of a parsed body.

    Reading typed arrays from the text takes a fraction of the time of casting
    each value of the VARIANT, which is left to bodies with a value of another type.
    """
    def member(typed: Column, name: str, kind: str) -> Column:
        return F.coalesce(typed["hourly"][name], F.array().cast(f"array<{kind}>"))

    def arrays(typed: Column) -> Column:
        # adding zero turns -0.0 into 0.0, as the cast does
        measures = [F.transform(member(typed, v, "double"), lambda x: x + F.lit(0.0)).alias(v) for v in HOURLY_VARIABLES]
        return F.when(typed["odd"].isNull(), F.struct(member(typed, "time", "string").alias("time"), *measures)).otherwise(_cast_hourly(parsed))

    whole = F.when(parsed.isNotNull(), body)
    return bind(F.from_json(whole, HOURLY_SCHEMA, {"columnNameOfCorruptRecord": "odd"}), arrays)


def failure_reason(http_status: Column, body: Column) -> Column:
    """First reason a response is unusable, or NULL when it is valid."""
    return bind(parse_body(F.when(http_status == 200, body)), lambda parsed: _reason(http_status, body, parsed))


def is_valid(http_status: Column, body: Column) -> Column:
    """True for a 200 response whose body is a JSON object without an ``error`` member."""
    return (http_status == 200) & body.isNotNull() & failure_reason(http_status, body).isNull()


def parse_hourly(body: Column) -> Column:
    """Struct of the five hourly arrays; a missing ``hourly`` object or key gives an empty array."""
    return bind(parse_body(body), lambda parsed: _hourly(parsed, body))


def read_response(http_status: Column, body: Column) -> Column:
    """Struct of ``reason`` (see :func:`failure_reason`) and the ``hourly`` arrays; NULL bodies and errors have empty ones."""
    return bind(parse_body(F.when(http_status == 200, body)), lambda parsed: F.struct(
        _reason(http_status, body, parsed).alias("reason"), _hourly(parsed, body).alias("hourly")))


def day_positions(time: Column, day: Column, span_days: int = 1) -> Column:
    """1-based positions of ``time`` on the requested day (text starts with ``day``, yyyy-MM-dd).

    With ``span_days`` > 1 the hours of the following days count too, which
    reproduces a reduction over the whole two-day response.
    """
    n = F.size(time)
    if span_days == 1:
        def keep(i):
            return F.try_element_at(time, i).startswith(day)
    else:
        first = F.to_date(day)

        def keep(i):
            hour_day = F.try_to_date(F.substring(F.try_element_at(time, i), 1, 10), "yyyy-MM-dd")
            return (hour_day >= first) & (hour_day < F.date_add(first, span_days))
    return F.when(
        n > 0,
        F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), keep),
    ).otherwise(F.array().cast("array<int>"))


DAILY_MEASURES = [
    "avg_temp_c",
    "min_temp_c",
    "max_temp_c",
    "humidity_avg",
    "wind_speed_avg_ms",
    "precipitation_mm",
]


def _hours_of_day(hourly: Column, day: Column, span_days: int) -> Column:
    """The measures of every hour of the day; of every position when there is no time array."""
    time = hourly.getField("time")
    values = {v: hourly.getField(v) for v in HOURLY_VARIABLES}
    positions = F.when(F.size(time) > 0, day_positions(time, day, span_days)).otherwise(
        F.filter(F.sequence(F.lit(0), F.greatest(*map(F.size, values.values()))), lambda i: i > 0))
    return F.transform(positions, lambda i: F.struct(
        *[F.try_element_at(column, i).alias(name) for name, column in values.items()],
        (i <= F.size(values["precipitation"])).alias("rain_reported")))


def daily_summary(hourly: Column, day: Column, span_days: int = 1) -> Column:
    """Struct of the six daily measures of one response, from one pass over the hours of ``day``.

    Means, minimum and maximum skip NULLs and are NULL without a value.
    Precipitation is 0 when all its hours are NULL and NULL when it has no
    hour.  Wind keeps the archive's unit (km/h) under the historical column
    name ``wind_speed_avg_ms``.  ``span_days`` widens the hours taken (see
    :func:`day_positions`).
    """
    averaged = HOURLY_VARIABLES[:3]
    unknown = F.lit(None).cast("double")
    start = F.struct(
        *[F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("n")).alias(v) for v in averaged],
        unknown.alias("low"), unknown.alias("high"), unknown.alias("rain"))

    def add(total: Column, hour: Column) -> Column:
        means = [F.struct((total[v]["sum"] + F.coalesce(hour[v], F.lit(0.0))).alias("sum"),
                          (total[v]["n"] + hour[v].isNotNull().cast("int")).alias("n")).alias(v) for v in averaged]
        rain = F.coalesce(total["rain"], F.lit(0.0)) + F.coalesce(hour["precipitation"], F.lit(0.0))
        return F.struct(
            *means, F.least(total["low"], hour["temperature_2m"]).alias("low"), F.greatest(total["high"], hour["temperature_2m"]).alias("high"),
            F.when(hour["rain_reported"], rain).otherwise(total["rain"]).alias("rain"))

    def finish(total: Column) -> Column:
        temperature, humidity, wind = [F.try_divide(total[v]["sum"], total[v]["n"]) for v in averaged]
        measures = [temperature, total["low"], total["high"], humidity, wind, total["rain"]]
        return F.struct(*[column.alias(name) for column, name in zip(measures, DAILY_MEASURES)])

    return F.aggregate(_hours_of_day(hourly, day, span_days), start, add, finish)


def daily_summary_columns(hourly: Column, day: Column, span_days: int = 1) -> list[Column]:
    """The fields of :func:`daily_summary` as columns."""
    summary = daily_summary(hourly, day, span_days)
    return [summary.getField(name).alias(name) for name in DAILY_MEASURES]


def hour_records(hourly: Column, day: Column) -> Column:
    """Array of (time, four measures) structs for the hours of ``day``; empty without a time array."""
    time = hourly.getField("time")
    pos = day_positions(time, day)
    return F.transform(
        pos,
        lambda i: F.struct(
            F.try_element_at(time, i).alias("time"),
            *[F.try_element_at(hourly.getField(v), i).alias(v) for v in HOURLY_VARIABLES],
        ),
    )


def hour_timestamp(time_text: Column) -> Column:
    """Archive hour text (``2024-01-01T05:00`` or with seconds) read as a UTC instant."""
    utc = F.concat(time_text, F.lit("Z"))
    return F.coalesce(
        F.try_to_timestamp(utc, F.lit("yyyy-MM-dd'T'HH:mmX")),
        F.try_to_timestamp(utc, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )
