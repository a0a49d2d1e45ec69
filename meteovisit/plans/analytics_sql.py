"""Reference SQL (DuckDB dialect) for the analytical jobs in ``analytics.py``.

Built on the core reference SQL, over views named after the landing tables.
"""

from meteovisit.plans.core_sql import (
    MART_FACT_TOURISM_WEATHER_SQL,
    BUILD_CORE_FACT_SQL,
    CLEAN_TOURISM_MONTHLY_SQL,
    CLEAN_WEATHER_DAILY_SQL,
    WEATHER_MONTHLY_SQL,
)

_SEASON = """CASE WHEN month(month_start) IN (12, 1, 2) THEN 'winter'
                 WHEN month(month_start) IN (3, 4, 5) THEN 'spring'
                 WHEN month(month_start) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END"""

VISITORS_BY_SEASON_SQL = f"""
SELECT region, {_SEASON} AS season, count(*) AS months, CAST(sum(tourists_total) AS BIGINT) AS visitors,
       avg(avg_temp_c) AS avg_temp_c
FROM ({BUILD_CORE_FACT_SQL}) f
GROUP BY ALL
"""

VISITORS_BY_TEMP_BUCKET_SQL = f"""
SELECT region,
       CASE WHEN avg_temp_c < 0 THEN 'below_0' WHEN avg_temp_c < 10 THEN '0_10'
            WHEN avg_temp_c < 20 THEN '10_20' ELSE '20_plus' END AS temp_bucket,
       count(*) AS months, CAST(sum(tourists_total) AS BIGINT) AS visitors,
       sum(tourists_total) / count(*) AS avg_visitors
FROM ({BUILD_CORE_FACT_SQL}) f
WHERE avg_temp_c IS NOT NULL
GROUP BY ALL
"""

VISITOR_YOY_GROWTH_SQL = f"""
WITH t AS ({CLEAN_TOURISM_MONTHLY_SQL})
SELECT c.region, c.month_start, c.tourists_total AS visitors, p.tourists_total AS prev_visitors,
       CASE WHEN p.tourists_total > 0 THEN (c.tourists_total - p.tourists_total) / p.tourists_total END AS growth
FROM t c JOIN t p ON c.region = p.region AND p.month_start = CAST(c.month_start - INTERVAL 12 MONTH AS DATE)
"""

SEASONAL_VISITOR_PROFILE_SQL = f"""
WITH g AS (
  SELECT region, CAST(month(month_start) AS INTEGER) AS month_num, count(*) AS years,
         avg(tourists_total) AS avg_visitors
  FROM ({CLEAN_TOURISM_MONTHLY_SQL}) t GROUP BY ALL)
SELECT region, month_num, years, avg_visitors,
       CASE WHEN avg(avg_visitors) OVER (PARTITION BY region) <> 0
            THEN avg_visitors / avg(avg_visitors) OVER (PARTITION BY region) END AS seasonality_index
FROM g
"""

ROLLING_VISITORS_12M_SQL = f"""
WITH t AS ({CLEAN_TOURISM_MONTHLY_SQL})
SELECT c.region, c.month_start, CAST(sum(p.tourists_total) AS BIGINT) AS visitors_12m,
       CAST(count(*) AS INTEGER) AS months_present
FROM t c JOIN t p ON c.region = p.region
 AND p.month_start <= c.month_start AND p.month_start > CAST(c.month_start - INTERVAL 12 MONTH AS DATE)
GROUP BY c.region, c.month_start
"""

TOP_REGIONS_BY_VISITORS_SQL = f"""
WITH g AS (SELECT year, region, CAST(sum(tourists_total) AS BIGINT) AS visitors
           FROM ({CLEAN_TOURISM_MONTHLY_SQL}) t GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY visitors DESC, region COLLATE "binary" ASC) AS rank FROM g)
SELECT year, CAST(rank AS INTEGER) AS rank, region, visitors FROM r WHERE rank <= 10
"""

WEATHER_VISITOR_CORRELATION_SQL = f"""
WITH f AS ({BUILD_CORE_FACT_SQL}),
     p AS (
  SELECT region,
         count(*) FILTER (WHERE tourists_total IS NOT NULL AND avg_temp_c IS NOT NULL) AS n_temp,
         corr(tourists_total, avg_temp_c) FILTER (WHERE tourists_total IS NOT NULL AND avg_temp_c IS NOT NULL) AS c_temp,
         min(avg_temp_c) FILTER (WHERE tourists_total IS NOT NULL) = max(avg_temp_c) FILTER (WHERE tourists_total IS NOT NULL)
           OR min(tourists_total) FILTER (WHERE avg_temp_c IS NOT NULL) = max(tourists_total) FILTER (WHERE avg_temp_c IS NOT NULL) AS flat_temp,
         count(*) FILTER (WHERE tourists_total IS NOT NULL AND precipitation_mm_sum IS NOT NULL) AS n_precip,
         corr(tourists_total, precipitation_mm_sum) FILTER (WHERE tourists_total IS NOT NULL AND precipitation_mm_sum IS NOT NULL) AS c_precip,
         min(precipitation_mm_sum) FILTER (WHERE tourists_total IS NOT NULL) = max(precipitation_mm_sum) FILTER (WHERE tourists_total IS NOT NULL)
           OR min(tourists_total) FILTER (WHERE precipitation_mm_sum IS NOT NULL) = max(tourists_total) FILTER (WHERE precipitation_mm_sum IS NOT NULL) AS flat_precip
  FROM f GROUP BY region)
SELECT region, n_temp, CASE WHEN n_temp >= 3 AND NOT flat_temp THEN c_temp END AS corr_temp,
       n_precip, CASE WHEN n_precip >= 3 AND NOT flat_precip THEN c_precip END AS corr_precip
FROM p
"""

MONTHLY_WEATHER_DETAIL_SQL = f"""
SELECT region, month_start, count(*) AS days_observed,
       count(*) FILTER (WHERE precipitation_mm > 0) AS days_with_rain,
       min(min_temp_c) AS min_temp_c, max(max_temp_c) AS max_temp_c,
       count(*) FILTER (WHERE temp_bucket = 'below_0') AS days_below_0,
       count(*) FILTER (WHERE temp_bucket = '0_10') AS days_0_10,
       count(*) FILTER (WHERE temp_bucket = '10_20') AS days_10_20,
       count(*) FILTER (WHERE temp_bucket = '20_plus') AS days_20_plus
FROM ({CLEAN_WEATHER_DAILY_SQL}) w
GROUP BY region, month_start
"""

DAILY_WEATHER_EXTREMES_SQL = f"""
WITH w AS ({CLEAN_WEATHER_DAILY_SQL}),
     ry AS (SELECT DISTINCT region, year FROM w),
     hot AS (SELECT region, year, dt, avg_temp_c AS v, row_number() OVER (PARTITION BY region, year ORDER BY avg_temp_c DESC, dt) AS rn FROM w WHERE avg_temp_c IS NOT NULL),
     cold AS (SELECT region, year, dt, avg_temp_c AS v, row_number() OVER (PARTITION BY region, year ORDER BY avg_temp_c ASC, dt) AS rn FROM w WHERE avg_temp_c IS NOT NULL),
     wet AS (SELECT region, year, dt, precipitation_mm AS v, row_number() OVER (PARTITION BY region, year ORDER BY precipitation_mm DESC, dt) AS rn FROM w WHERE precipitation_mm IS NOT NULL)
SELECT ry.region, ry.year, hot.dt AS hottest_dt, hot.v AS hottest_temp, cold.dt AS coldest_dt, cold.v AS coldest_temp,
       wet.dt AS wettest_dt, wet.v AS wettest_mm
FROM ry
LEFT JOIN hot ON hot.region = ry.region AND hot.year = ry.year AND hot.rn = 1
LEFT JOIN cold ON cold.region = ry.region AND cold.year = ry.year AND cold.rn = 1
LEFT JOIN wet ON wet.region = ry.region AND wet.year = ry.year AND wet.rn = 1
"""

TEMPERATURE_ANOMALIES_SQL = f"""
SELECT region, month_start, avg_temp_c,
       avg(avg_temp_c) OVER (PARTITION BY region, month(month_start)) AS normal_temp_c,
       avg_temp_c - avg(avg_temp_c) OVER (PARTITION BY region, month(month_start)) AS anomaly_c
FROM ({WEATHER_MONTHLY_SQL}) m
WHERE avg_temp_c IS NOT NULL
"""

GENDER_SHARE_TRENDS_SQL = f"""
SELECT region, year, count(*) AS months, CAST(sum(female_count) AS BIGINT) AS female,
       CAST(sum(tourists_total) AS BIGINT) AS total, sum(female_count) / sum(tourists_total) AS female_share
FROM ({CLEAN_TOURISM_MONTHLY_SQL}) t
WHERE female_count IS NOT NULL AND tourists_total > 0
GROUP BY region, year
"""

WEATHER_COVERAGE_GAPS_SQL = f"""
WITH c AS (SELECT region, month_start, count(*) AS n FROM ({CLEAN_WEATHER_DAILY_SQL}) w GROUP BY ALL),
     s AS (SELECT region, min(month_start) AS lo, max(month_start) AS hi FROM c GROUP BY region),
     spine AS (SELECT region, CAST(m AS DATE) AS month_start FROM s, generate_series(s.lo, s.hi, INTERVAL 1 MONTH) g(m))
SELECT spine.region, spine.month_start,
       CAST(day(last_day(spine.month_start)) AS INTEGER) AS days_in_month,
       coalesce(c.n, 0) AS days_observed,
       day(last_day(spine.month_start)) - coalesce(c.n, 0) AS missing_days
FROM spine LEFT JOIN c ON c.region = spine.region AND c.month_start = spine.month_start
WHERE day(last_day(spine.month_start)) > coalesce(c.n, 0)
"""

VISITOR_COVERAGE_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT region, month_start FROM ({CLEAN_TOURISM_MONTHLY_SQL}) x),
     s AS (SELECT region, min(month_start) AS lo, max(month_start) AS hi FROM t GROUP BY region),
     spine AS (SELECT region, CAST(m AS DATE) AS month_start FROM s, generate_series(s.lo, s.hi, INTERVAL 1 MONTH) g(m))
SELECT spine.region, spine.month_start FROM spine JOIN s USING (region)
WHERE spine.month_start > s.lo AND spine.month_start < s.hi
  AND NOT EXISTS (SELECT 1 FROM t WHERE t.region = spine.region AND t.month_start = spine.month_start)
"""

REGION_MONTH_PANEL_SQL = f"""
SELECT coalesce(t.region, w.region) AS region, coalesce(t.month_start, w.month_start) AS month_start,
       t.tourists_total, w.avg_temp_c, w.precipitation_mm_sum,
       t.region IS NOT NULL AS has_visitors, w.region IS NOT NULL AS has_weather
FROM ({CLEAN_TOURISM_MONTHLY_SQL}) t
FULL OUTER JOIN ({WEATHER_MONTHLY_SQL}) w ON t.region = w.region AND t.month_start = w.month_start
"""

INTERPOLATE_MISSING_DAYS_SQL = f"""
WITH k AS (SELECT region, dt, avg_temp_c FROM ({CLEAN_WEATHER_DAILY_SQL}) w WHERE avg_temp_c IS NOT NULL),
     s AS (SELECT region, min(dt) AS lo, max(dt) AS hi FROM k GROUP BY region),
     d AS (SELECT region, CAST(x AS DATE) AS dt FROM s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) g(x)),
     j AS (SELECT d.region, d.dt, k.avg_temp_c,
                  (SELECT max(k2.dt) FROM k k2 WHERE k2.region = d.region AND k2.dt <= d.dt) AS da,
                  (SELECT min(k3.dt) FROM k k3 WHERE k3.region = d.region AND k3.dt >= d.dt) AS db
           FROM d LEFT JOIN k ON k.region = d.region AND k.dt = d.dt)
SELECT j.region, j.dt,
       coalesce(j.avg_temp_c, a.avg_temp_c + (b.avg_temp_c - a.avg_temp_c) * (j.dt - j.da) / (j.db - j.da)) AS avg_temp_c,
       j.avg_temp_c IS NULL AS interpolated
FROM j
JOIN k a ON a.region = j.region AND a.dt = j.da
JOIN k b ON b.region = j.region AND b.dt = j.db
"""

VISITOR_SHARE_BY_REGION_SQL = f"""
WITH t AS ({CLEAN_TOURISM_MONTHLY_SQL}),
     r AS (SELECT year, region, CAST(sum(tourists_total) AS BIGINT) AS visitors FROM t GROUP BY year, region),
     y AS (SELECT year, CAST(sum(tourists_total) AS BIGINT) AS year_visitors FROM t GROUP BY year)
SELECT r.year, r.region, r.visitors, y.year_visitors,
       CASE WHEN y.year_visitors <> 0 THEN r.visitors / y.year_visitors END AS share
FROM r JOIN y USING (year)
"""

SEASON_ADJUSTED_WEATHER_EFFECT_SQL = f"""
WITH fact AS ({MART_FACT_TOURISM_WEATHER_SQL}),
known AS (SELECT *, month(month_start) AS m FROM fact WHERE avg_temp_c IS NOT NULL),
usual AS (
  SELECT region, m, avg(tourists_total) AS visitors, avg(avg_temp_c) AS temp, avg(precipitation_mm_sum) AS rain
  FROM known GROUP BY region, m HAVING count(*) >= 2 AND avg(tourists_total) > 0
),
moves AS (
  SELECT CASE WHEN m IN (12, 1, 2) THEN 'winter' WHEN m < 6 THEN 'spring' WHEN m < 9 THEN 'summer' ELSE 'autumn' END AS season,
         tourists_total / visitors - 1 AS v, avg_temp_c - temp AS t, precipitation_mm_sum - rain AS p
  FROM known JOIN usual USING (region, m)
),
fit AS (
  SELECT season, count(*) AS n, sum(v * v) AS vv, sum(t * v) AS tv, sum(p * v) AS pv,
         (sum(p * p) * sum(t * v) - sum(t * p) * sum(p * v)) / (sum(t * t) * sum(p * p) - sum(t * p) ^ 2) AS per_degree,
         (sum(t * t) * sum(p * v) - sum(t * p) * sum(t * v)) / (sum(t * t) * sum(p * p) - sum(t * p) ^ 2) AS per_mm
  FROM moves GROUP BY season HAVING count(*) >= 12
)
SELECT season, n, per_degree AS visitors_per_degree, per_mm AS visitors_per_mm, (per_degree * tv + per_mm * pv) / vv AS r2
FROM fit
"""

WEATHER_ADJUSTED_VISITORS_SQL = f"""
WITH fact AS ({MART_FACT_TOURISM_WEATHER_SQL}),
effect AS ({SEASON_ADJUSTED_WEATHER_EFFECT_SQL}),
usual AS (
  SELECT region, month(month_start) AS m, avg(tourists_total) AS visitors, avg(avg_temp_c) AS temp, avg(precipitation_mm_sum) AS rain
  FROM fact WHERE avg_temp_c IS NOT NULL GROUP BY ALL HAVING count(*) >= 2 AND avg(tourists_total) > 0
),
months AS (
  SELECT f.region, month_start, tourists_total, visitors, {_SEASON} AS season, avg_temp_c - temp AS t, precipitation_mm_sum - rain AS p
  FROM fact f JOIN usual u ON f.region IS NOT DISTINCT FROM u.region AND month(month_start) = m WHERE avg_temp_c IS NOT NULL
)
SELECT region, month_start, tourists_total, visitors AS usual_visitors,
       visitors * (visitors_per_degree * t + visitors_per_mm * p) AS weather_visitors,
       tourists_total - visitors * (visitors_per_degree * t + visitors_per_mm * p) AS adjusted_visitors
FROM months LEFT JOIN effect USING (season)
"""

IMPLAUSIBLE_VISITOR_FIGURES_SQL = f"""
WITH t AS ({CLEAN_TOURISM_MONTHLY_SQL}),
usual AS (
  SELECT a.region, a.month_start, CASE WHEN count(b.tourists_total) >= 3 THEN median(b.tourists_total) END AS usual_visitors
  FROM t a LEFT JOIN t b ON a.region = b.region AND month(a.month_start) = month(b.month_start) AND a.month_start <> b.month_start
  GROUP BY ALL
),
judged AS (
  SELECT t.region, t.month_start, tourists_total, female_count, male_count, usual_visitors, list_filter([
    CASE WHEN tourists_total < 0 THEN 'negative' END,
    CASE WHEN greatest(female_count, male_count) > tourists_total THEN 'part_above_total' END,
    CASE WHEN usual_visitors > 0 AND tourists_total >= 10 * usual_visitors THEN 'too_high' END,
    CASE WHEN usual_visitors > 0 AND usual_visitors >= 10 * tourists_total THEN 'too_low' END], lambda x: x IS NOT NULL) AS reasons
  FROM t JOIN usual USING (region, month_start)
)
SELECT * FROM judged WHERE len(reasons) > 0
"""
