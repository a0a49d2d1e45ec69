"""Reference SQL (DuckDB dialect) for the core and mart jobs.

Each constant states in plain SQL what the matching job in ``core.py``
returns, over views named after the landing tables.  Tests run them in
DuckDB and compare with the Spark result.
"""

CLEAN_WEATHER_DAILY_SQL = """
SELECT region, dt, avg_temp_c, min_temp_c, max_temp_c, humidity_avg, wind_speed_avg_ms,
       coalesce(precipitation_mm, 0.0) AS precipitation_mm,
       CAST(date_trunc('month', dt) AS DATE) AS month_start,
       CAST(year(dt) AS INTEGER) AS year,
       CAST(month(dt) AS INTEGER) AS month,
       CASE WHEN avg_temp_c < 0 THEN 'below_0' WHEN avg_temp_c < 10 THEN '0_10'
            WHEN avg_temp_c < 20 THEN '10_20' ELSE '20_plus' END AS temp_bucket
FROM (SELECT *, row_number() OVER (PARTITION BY region, dt ORDER BY loaded_at DESC) AS rn
      FROM weather_daily) ranked
WHERE rn = 1
"""

CLEAN_TOURISM_MONTHLY_SQL = """
SELECT period_month, region, tourists_total, female_count, male_count,
       period_month AS month_start,
       CAST(year(period_month) AS INTEGER) AS year,
       CAST(month(period_month) AS INTEGER) AS month,
       CASE WHEN tourists_total > 0 AND female_count IS NOT NULL
            THEN female_count / tourists_total END AS female_share,
       CASE WHEN tourists_total > 0 AND male_count IS NOT NULL
            THEN male_count / tourists_total END AS male_share
FROM (SELECT period_month, coalesce(region, 'Zavilmi') AS region, tourists_total, female_count,
             male_count,
             row_number() OVER (PARTITION BY coalesce(region, 'Zavilmi'), period_month
                                ORDER BY loaded_at DESC, region IS NOT NULL DESC) AS rn
      FROM tourism_monthly) ranked
WHERE rn = 1
"""

WEATHER_MONTHLY_SQL = f"""
SELECT region, month_start, avg(avg_temp_c) AS avg_temp_c, avg(humidity_avg) AS humidity_avg,
       avg(wind_speed_avg_ms) AS wind_speed_avg_ms, sum(precipitation_mm) AS precipitation_mm_sum
FROM ({CLEAN_WEATHER_DAILY_SQL}) cw
GROUP BY region, month_start
"""

BUILD_CORE_FACT_SQL = f"""
SELECT t.month_start, t.region, t.tourists_total, t.female_count, t.male_count,
       t.female_share, t.male_share, w.avg_temp_c, w.humidity_avg, w.wind_speed_avg_ms,
       w.precipitation_mm_sum
FROM ({CLEAN_TOURISM_MONTHLY_SQL}) t
LEFT JOIN ({WEATHER_MONTHLY_SQL}) w ON t.region = w.region AND t.month_start = w.month_start
"""

MART_FACT_TOURISM_WEATHER_SQL = f"""
SELECT month_start, region, tourists_total, avg_temp_c, humidity_avg, wind_speed_avg_ms,
       precipitation_mm_sum
FROM ({BUILD_CORE_FACT_SQL}) f
"""

DIM_DATE_SQL = f"""
SELECT CAST(m AS DATE) AS month_start, CAST(year(m) AS INTEGER) AS year,
       strftime(m, '%B') AS month_name, CAST(month(m) AS INTEGER) AS month_num,
       CASE WHEN month(m) IN (12, 1, 2) THEN 'winter' WHEN month(m) IN (3, 4, 5) THEN 'spring'
            WHEN month(m) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
FROM (SELECT date_trunc('month', min(month_start)) AS lo, date_trunc('month', max(month_start)) AS hi
      FROM ({MART_FACT_TOURISM_WEATHER_SQL}) f) b,
     generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS s(m)
WHERE b.lo IS NOT NULL
"""

DIM_REGION_SQL = f"SELECT DISTINCT region FROM ({MART_FACT_TOURISM_WEATHER_SQL}) f"

DIM_WEATHER_BINS_SQL = "SELECT bin_name, t_min, t_max FROM weather_bins"

NULL_KEY_ROWS_SQL = f"""
SELECT 'month_start' AS failed_column, * FROM ({MART_FACT_TOURISM_WEATHER_SQL}) f WHERE month_start IS NULL
UNION ALL
SELECT 'region' AS failed_column, * FROM ({MART_FACT_TOURISM_WEATHER_SQL}) f WHERE region IS NULL
"""

DUPLICATE_KEY_VALUES_SQL = f"""
SELECT 'unique_dim_region_region' AS check_name, region AS unique_field, count(*) AS n_records
FROM ({DIM_REGION_SQL}) d WHERE region IS NOT NULL GROUP BY region HAVING count(*) > 1
UNION ALL
SELECT 'unique_dim_date_month_start', strftime(month_start, '%Y-%m-%d'), count(*)
FROM ({DIM_DATE_SQL}) d WHERE month_start IS NOT NULL GROUP BY month_start HAVING count(*) > 1
UNION ALL
SELECT 'unique_dim_weather_bins_bin_name', bin_name, count(*)
FROM weather_bins WHERE bin_name IS NOT NULL GROUP BY bin_name HAVING count(*) > 1
"""

ORPHAN_FACT_ROWS_SQL = f"""
SELECT 'relationships_fact_month_start_dim_date' AS check_name,
       strftime(f.month_start, '%Y-%m-%d') AS from_field
FROM ({MART_FACT_TOURISM_WEATHER_SQL}) f
LEFT JOIN ({DIM_DATE_SQL}) d ON f.month_start = d.month_start
WHERE f.month_start IS NOT NULL AND d.month_start IS NULL
UNION ALL
SELECT 'relationships_fact_region_dim_region', f.region
FROM ({MART_FACT_TOURISM_WEATHER_SQL}) f
LEFT JOIN ({DIM_REGION_SQL}) d ON f.region = d.region
WHERE f.region IS NOT NULL AND d.region IS NULL
"""

QUALITY_REPORT_SQL = f"""
WITH fact AS ({MART_FACT_TOURISM_WEATHER_SQL}),
     dd AS ({DIM_DATE_SQL}),
     dr AS ({DIM_REGION_SQL}),
     checks AS (
  SELECT 'not_null_dim_region_region' AS check_name, (SELECT count(*) FROM dr WHERE region IS NULL) AS failures
  UNION ALL SELECT 'not_null_dim_date_month_start', (SELECT count(*) FROM dd WHERE month_start IS NULL)
  UNION ALL SELECT 'not_null_dim_weather_bins_bin_name', (SELECT count(*) FROM weather_bins WHERE bin_name IS NULL)
  UNION ALL SELECT 'not_null_fact_tourism_weather_month_start', (SELECT count(*) FROM fact WHERE month_start IS NULL)
  UNION ALL SELECT 'not_null_fact_tourism_weather_region', (SELECT count(*) FROM fact WHERE region IS NULL)
  UNION ALL SELECT 'unique_dim_region_region',
    (SELECT count(*) FROM (SELECT region FROM dr WHERE region IS NOT NULL GROUP BY region HAVING count(*) > 1))
  UNION ALL SELECT 'unique_dim_date_month_start',
    (SELECT count(*) FROM (SELECT month_start FROM dd WHERE month_start IS NOT NULL GROUP BY month_start HAVING count(*) > 1))
  UNION ALL SELECT 'unique_dim_weather_bins_bin_name',
    (SELECT count(*) FROM (SELECT bin_name FROM weather_bins WHERE bin_name IS NOT NULL GROUP BY bin_name HAVING count(*) > 1))
  UNION ALL SELECT 'relationships_fact_month_start_dim_date',
    (SELECT count(*) FROM fact f WHERE f.month_start IS NOT NULL AND f.month_start NOT IN (SELECT month_start FROM dd WHERE month_start IS NOT NULL))
  UNION ALL SELECT 'relationships_fact_region_dim_region',
    (SELECT count(*) FROM fact f WHERE f.region IS NOT NULL AND f.region NOT IN (SELECT region FROM dr WHERE region IS NOT NULL))
)
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures <> 0 AS should_warn, failures <> 0 AS should_error
FROM checks
"""
