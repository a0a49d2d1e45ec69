"""The whole refresh: raw reports and weather responses to tested marts in one run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from meteovisit.operators import cleaning, rollups
from meteovisit.plans.core import publish_marts
from meteovisit.plans.reports import load_reports
from meteovisit.plans.weather import load_weather
from meteovisit.sources.tables import LandingTables
from meteovisit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh_warehouse(spark: SparkSession, source_dir: str, fail_on_check: bool = False) -> DataFrame:
    """Ingest reports and weather responses, clean, build the core fact and marts, run the ten checks.

    Every step replaces whole tables computed from the landing folder, so
    a run stopped part-way and started again, or a second run on the same
    input, publishes the same rows (only ``loaded_at`` stamps differ).
    Check verdicts are stored in audit.quality_report; with
    ``fail_on_check`` a failing check ends the run in error after
    publishing.  Returns the published mart fact.
    """
    t = LandingTables(spark, source_dir)
    wh = Warehouse(spark)

    # 1. keyed loads into staging
    p_tourism = load_reports(t, t.tourism_monthly, wh)
    p_weather = load_weather(t.weather_payloads, t.locations, t.weather_daily, wh)

    # 2. core layer over the staging tables as the loads left them
    staged_tourism = p_tourism.read(spark)
    staged_weather = p_weather.read(spark)
    p_wclean = wh.publish_table(cleaning.clean_weather_daily(staged_weather), "core", "weather_daily_clean")
    p_tclean = wh.publish_table(cleaning.clean_tourism_monthly(staged_tourism), "core", "tourism_monthly_clean")
    core = rollups.core_fact(
        p_tclean.read(spark), rollups.weather_monthly(p_wclean.read(spark))
    )
    p_core = wh.publish_table(core, "core", "fact_tourism_weather")
    log.info("core.fact_tourism_weather: %d rows written", p_core.rows)

    # 3. marts and checks
    published, _ = publish_marts(spark, t, wh, fail_on_check=fail_on_check)
    fact = next(p for p in published if p.layer == "marts" and p.name == "fact_tourism_weather")
    return fact.read(spark)
