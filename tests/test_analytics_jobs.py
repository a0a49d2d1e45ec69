"""Analytical jobs against their reference SQL, on sf0.01 and the odd tables."""

import pytest

from meteovisit.plans import analytics, analytics_sql
from tests.support import assert_same_rows, duck_rows

CASES = [
    ("season_adjusted_weather_effect", analytics.season_adjusted_weather_effect, analytics_sql.SEASON_ADJUSTED_WEATHER_EFFECT_SQL),
    ("visitors_by_season", analytics.visitors_by_season, analytics_sql.VISITORS_BY_SEASON_SQL),
    ("visitors_by_temp_bucket", analytics.visitors_by_temp_bucket, analytics_sql.VISITORS_BY_TEMP_BUCKET_SQL),
    ("visitor_yoy_growth", analytics.visitor_yoy_growth, analytics_sql.VISITOR_YOY_GROWTH_SQL),
    ("seasonal_visitor_profile", analytics.seasonal_visitor_profile, analytics_sql.SEASONAL_VISITOR_PROFILE_SQL),
    ("rolling_visitors_12m", analytics.rolling_visitors_12m, analytics_sql.ROLLING_VISITORS_12M_SQL),
    ("top_regions_by_visitors", analytics.top_regions_by_visitors, analytics_sql.TOP_REGIONS_BY_VISITORS_SQL),
    ("weather_visitor_correlation", analytics.weather_visitor_correlation, analytics_sql.WEATHER_VISITOR_CORRELATION_SQL),
    ("monthly_weather_detail", analytics.monthly_weather_detail, analytics_sql.MONTHLY_WEATHER_DETAIL_SQL),
    ("daily_weather_extremes", analytics.daily_weather_extremes, analytics_sql.DAILY_WEATHER_EXTREMES_SQL),
    ("temperature_anomalies", analytics.temperature_anomalies, analytics_sql.TEMPERATURE_ANOMALIES_SQL),
    ("gender_share_trends", analytics.gender_share_trends, analytics_sql.GENDER_SHARE_TRENDS_SQL),
    ("weather_coverage_gaps", analytics.weather_coverage_gaps, analytics_sql.WEATHER_COVERAGE_GAPS_SQL),
    ("visitor_coverage_gaps", analytics.visitor_coverage_gaps, analytics_sql.VISITOR_COVERAGE_GAPS_SQL),
    ("region_month_panel", analytics.region_month_panel, analytics_sql.REGION_MONTH_PANEL_SQL),
    ("interpolate_missing_days", analytics.interpolate_missing_days, analytics_sql.INTERPOLATE_MISSING_DAYS_SQL),
    ("visitor_share_by_region", analytics.visitor_share_by_region, analytics_sql.VISITOR_SHARE_BY_REGION_SQL),
    ("weather_adjusted_visitors", analytics.weather_adjusted_visitors, analytics_sql.WEATHER_ADJUSTED_VISITORS_SQL),
    ("implausible_visitor_figures", analytics.implausible_visitor_figures, analytics_sql.IMPLAUSIBLE_VISITOR_FIGURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, job, sql):
    assert_same_rows(job(spark, sf_mid).collect(), duck_rows(sf_mid, sql), digits=8)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duck_rows(odd_dir, sql), digits=8)
