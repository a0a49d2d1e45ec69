"""Brute-force statement of the weather-response rules (json.loads per body), used only to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq

VARS = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation"]


def rows(source_dir):
    return pq.read_table(f"{source_dir}/weather_payloads.parquet").to_pylist()


def reason(r):
    if r["http_status"] != 200:
        return "http_error"
    if r["body"] is None:
        return "no_body"
    try:
        obj = json.loads(r["body"])
    except ValueError:
        return "bad_json"
    if not isinstance(obj, dict):
        return "bad_json"
    if "error" in obj:
        return "error_body"
    return None


def hourly(r):
    h = json.loads(r["body"]).get("hourly") or {}
    out = {"time": h.get("time") or []}
    for v in VARS:
        out[v] = [None if x is None else float(x) for x in (h.get(v) or [])]
    return out


def _mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def day_values(h, var, day):
    t = h["time"]
    if not t:
        return h[var]
    pos = [i for i, x in enumerate(t) if x is not None and x.startswith(day)]
    return [h[var][i] for i in pos if i < len(h[var])]


def summary(r):
    h = hourly(r)
    day = r["start_date"].isoformat()
    temp = day_values(h, "temperature_2m", day)
    nn = [x for x in temp if x is not None]
    precip = day_values(h, "precipitation", day)
    return (
        _mean(temp),
        min(nn) if nn else None,
        max(nn) if nn else None,
        _mean(day_values(h, "relative_humidity_2m", day)),
        _mean(day_values(h, "wind_speed_10m", day)),
        (sum(x for x in precip if x is not None) if precip else None),
    )


def latest_valid(source_dir):
    best = {}
    for r in rows(source_dir):
        if reason(r) is not None:
            continue
        key = (r["location_id"], r["start_date"])
        rank = (r["fetched_at"], r["payload_id"])
        if key not in best or rank > (best[key]["fetched_at"], best[key]["payload_id"]):
            best[key] = r
    return best


def valid_by_day(source_dir):
    out = {}
    for r in rows(source_dir):
        if reason(r) is None:
            out.setdefault((r["location_id"], r["start_date"]), {})[r["payload_id"]] = r
    return out


def lag_days(r):
    start = dt.datetime.combine(r["start_date"], dt.time(), tzinfo=dt.timezone.utc)
    return math.floor((r["fetched_at"] - start).total_seconds() / 86400)
