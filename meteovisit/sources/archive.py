"""Calling the hourly weather archive for planned requests and storing the raw responses.

Requests are spread over ``tasks`` Spark tasks and each task paces its own
calls, so the total request rate keeps to ``requests_per_second``.  HTTP
error statuses are recorded with their body for validation to quarantine;
a network failure fails the task, and Spark retries it.  Because retries
and repeated actions would call the archive again, the responses are
stored before anything reads them.
"""

from __future__ import annotations

import sys
import datetime as dt
import ssl
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteovisit.schemas import WEATHER_PAYLOADS

# Public hourly weather archive endpoint; callers may point elsewhere.
ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"

REQUEST_COLUMNS = ["location_id", "latitude", "longitude", "start_date", "end_date"]
Fetcher = Callable[[dict], tuple[int, str | None]]
# Seconds of delay that later calls may make up; after longer ones the pace starts anew, without a burst.
MADE_UP = 0.1


class Pace:
    """Lets one call start every ``interval`` seconds.

    Starts follow a timetable, so that the little that every sleep lasts too
    long does not add up over many calls.
    """

    def __init__(self, interval: float, clock: Callable[[], float] = time.monotonic, sleep: Callable[[float], None] = time.sleep):
        self.interval, self.clock, self.sleep = interval, clock, sleep
        self.due = clock()

    def wait(self) -> None:
        """Return when the next call may start."""
        ahead = self.due - self.clock()
        if ahead > 0:
            self.sleep(ahead)
        self.due = max(self.due, self.clock() - MADE_UP) + self.interval


def request_url(request: dict, base_url: str = ARCHIVE_URL) -> str:
    params = {
        "latitude": request["latitude"],
        "longitude": request["longitude"],
        "start_date": str(request["start_date"]),
        "end_date": str(request["end_date"]),
        "hourly": request.get("variables") or "temperature_2m,relative_humidity_2m,wind_speed_10m,precipitation",
        "timezone": request.get("timezone") or "UTC",
    }
    return f"{base_url}?{urllib.parse.urlencode(params)}"


def http_fetcher(base_url: str = ARCHIVE_URL, timeout: float = 30.0) -> Fetcher:
    """GET with certificate verification and a timeout; returns (status, body)."""

    def fetch(request: dict) -> tuple[int, str | None]:
        context = ssl.create_default_context()
        try:
            with urllib.request.urlopen(request_url(request, base_url), timeout=timeout, context=context) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            body = err.read()
            return err.code, body.decode("utf-8", "replace") if body else None

    return fetch


def fetch_weather_payloads(
    requests: DataFrame,
    fetch: Fetcher | None = None,
    requests_per_second: float | None = 2.0,
    tasks: int = 1,
) -> DataFrame:
    """One archive call per request row; returns rows shaped like the raw payload table.

    ``fetch`` receives each request as a dict (all of its columns) and
    returns ``(http_status, body)``.  ``payload_id`` is a hash of the
    location, day and fetch time.
    """
    fetch = fetch or http_fetcher()
    interval = (tasks / requests_per_second) if requests_per_second else 0.0
    out_schema = (
        "location_id bigint, latitude double, longitude double, start_date date, end_date date, "
        "fetched_at timestamp, http_status int, body string"
    )

    def run(batches):
        pace = Pace(interval)
        for pdf in batches:
            rows = []
            for request in pdf.to_dict("records"):
                pace.wait()
                status, body = fetch(request)
                fetched_at = dt.datetime.now(dt.timezone.utc)
                rows.append(
                    (request["location_id"], request["latitude"], request["longitude"], request["start_date"],
                     request["end_date"], fetched_at, int(status), body)
                )
            yield pd.DataFrame(rows, columns=["location_id", "latitude", "longitude", "start_date", "end_date",
                                              "fetched_at", "http_status", "body"])

    fetched = requests.repartition(tasks).mapInPandas(run, out_schema)
    with_id = fetched.withColumn("payload_id", F.xxhash64("location_id", "start_date", "fetched_at"))
    return with_id.select(*[f.name for f in WEATHER_PAYLOADS.fields])


def fetch_and_store(spark: SparkSession, requests: DataFrame, folder: str, fetch: Fetcher | None = None,
                    requests_per_second: float | None = 2.0, tasks: int = 1) -> DataFrame:
    """Fetch every request once, append the raw responses under ``folder`` and return what was stored."""
    run_dir = f"{folder.rstrip('/')}/fetch_run={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    fetch_weather_payloads(requests, fetch, requests_per_second, tasks).write.parquet(run_dir)
    return spark.read.schema(WEATHER_PAYLOADS).parquet(run_dir)


# Answers a frame of requests, asked for the n-th time, with rows shaped like the raw payload table.
Archive = Callable[[DataFrame, int], DataFrame]


def live_archive(fetch: Fetcher | None = None, requests_per_second: float | None = 2.0, tasks: int = 1) -> Archive:
    """The archive behind ``fetch``, called at a capped rate."""
    return lambda requests, attempt: fetch_weather_payloads(requests, fetch, requests_per_second, tasks)


def recorded_archive(answers: DataFrame) -> Archive:
    """An archive that repeats recorded answers: for the n-th time it is asked, those with ``attempt`` n."""
    def ask(requests: DataFrame, attempt: int) -> DataFrame:
        key = ["location_id", "start_date"]
        answer = answers.where(F.col("attempt") == attempt).select(*key, "http_status", "body").dropDuplicates(key)
        return requests.join(answer, key).withColumn("fetched_at", F.current_timestamp()).withColumn(
            "payload_id", F.xxhash64(*key, "fetched_at", F.lit(attempt))).select([f.name for f in WEATHER_PAYLOADS.fields])

    return ask


class AnswerStore:
    """Raw responses of all runs in one folder, written month by month so that a stopped run keeps whole months."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def read(self) -> DataFrame:
        """Everything stored so far; no rows before the first answer."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], WEATHER_PAYLOADS)
        return self.spark.read.schema(WEATHER_PAYLOADS).parquet(self.folder)

    def add(self, answers: DataFrame) -> None:
        answers.write.mode("append").parquet(self.folder)


def ask_until_valid(missing: Callable[[], DataFrame], store: AnswerStore, archive: Archive, tries: int = 3, months_at_once: int = 1) -> None:
    """Send the requests of ``missing()`` until each has a valid answer, ``tries`` times at most; store every answer.

    ``missing`` plans anew from what is stored, so a request is repeated only
    while it lacks a valid answer.  Each Spark job covers ``months_at_once``
    calendar months and stores its answers as it ends: a run that is stopped
    and started again asks only for what the finished jobs left open.
    """
    for attempt in range(1, tries + 1):
        requests = missing()
        month = F.trunc("start_date", "month")
        months = sorted(r[0] for r in requests.select(month).distinct().collect())  # calendar months, whatever the size
        for first in range(0, len(months), months_at_once):
            span = months[first:first + months_at_once]
            store.add(archive(requests.where(month.between(span[0], span[-1])), attempt))


# Tasks run this module's functions in Python workers; shipping them by value
# means a worker does not need the package on its own import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
