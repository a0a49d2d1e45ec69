"""Analyses of visitors and weather over the clean tables and the core fact.

Every grouping here is a partial (map-side) aggregate keyed by at least
region and a time unit, and every window is partitioned by a key that
holds a bounded number of rows (one region's months, one calendar month's
years), so a region with a third of all rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteovisit.functions.calendar import season, temp_bucket


def visitors_by_season(fact: DataFrame) -> DataFrame:
    """Months, visitors and mean temperature per region and season, over all years."""
    return fact.groupBy("region", season(F.month("month_start")).alias("season")).agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("tourists_total").cast("bigint").alias("visitors"),
        F.avg("avg_temp_c").alias("avg_temp_c"),
    )


def visitors_by_temp_bucket(fact: DataFrame) -> DataFrame:
    """Months, visitors and visitors per month per region and monthly temperature bucket (months with weather only)."""
    g = fact.filter(F.col("avg_temp_c").isNotNull()).groupBy(
        "region", temp_bucket(F.col("avg_temp_c")).alias("temp_bucket")
    ).agg(F.count(F.lit(1)).alias("months"), F.sum("tourists_total").cast("bigint").alias("visitors"))
    return g.withColumn("avg_visitors", F.col("visitors") / F.col("months"))


def visitor_yoy_growth(tourism: DataFrame) -> DataFrame:
    """Visitors against the same month one year earlier, per region; growth when the earlier month is positive.

    An equi-join on (region, month) pairs each month with the one a year
    before, so there is no per-region window to skew.
    """
    cur = tourism.select("region", "month_start", F.col("tourists_total").alias("visitors"))
    prev = tourism.select(
        "region",
        F.add_months("month_start", 12).alias("month_start"),
        F.col("tourists_total").alias("prev_visitors"),
    )
    j = cur.join(prev, ["region", "month_start"])
    return j.select(
        "region",
        "month_start",
        "visitors",
        "prev_visitors",
        F.when(
            F.col("prev_visitors") > 0,
            (F.col("visitors") - F.col("prev_visitors")) / F.col("prev_visitors"),
        ).alias("growth"),
    )


def seasonal_visitor_profile(tourism: DataFrame) -> DataFrame:
    """Mean visitors per region and calendar month, and its ratio to the region's mean over its months."""
    g = tourism.groupBy("region", F.month("month_start").alias("month_num")).agg(
        F.count(F.lit(1)).alias("years"), F.avg("tourists_total").alias("avg_visitors")
    )
    # at most twelve rows per region reach this window
    base = F.avg("avg_visitors").over(Window.partitionBy("region"))
    return g.withColumn(
        "seasonality_index", F.when(base != 0, F.col("avg_visitors") / base)
    )


def rolling_visitors_12m(tourism: DataFrame) -> DataFrame:
    """Visitors over the twelve months ending with each row's month, and how many of them have figures.

    Each month is copied to the twelve months it counts toward and summed
    there by a partial aggregate, instead of a range window over a
    region's whole history.
    """
    rows = tourism.select("region", "month_start", "tourists_total")
    spread = rows.select(
        "region",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda k: F.add_months("month_start", k))).alias(
            "month_start"
        ),
        "tourists_total",
    )
    sums = spread.groupBy("region", "month_start").agg(
        F.sum("tourists_total").cast("bigint").alias("visitors_12m"),
        F.count(F.lit(1)).cast("int").alias("months_present"),
    )
    return rows.select("region", "month_start").join(sums, ["region", "month_start"])


def top_regions_by_visitors(tourism: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` regions by yearly visitors, ranked per year (ties by region name).

    The rank filter becomes a partial window group limit, so each task
    forwards at most ``top`` regions per year.
    """
    g = tourism.groupBy("year", "region").agg(F.sum("tourists_total").cast("bigint").alias("visitors"))
    w = Window.partitionBy("year").orderBy(F.col("visitors").desc(), F.col("region").asc())
    ranked = g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "region", "visitors")


def _pair_moments(x: str, y: str, prefix: str):
    """Aggregates for a correlation over rows where both values are known."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x).cast("double"))
    ys = F.when(both, F.col(y).cast("double"))
    return [
        F.count_if(both).alias(f"n_{prefix}"),
        F.covar_pop(xs, ys).alias(f"__cxy_{prefix}"),
        F.var_pop(xs).alias(f"__vx_{prefix}"),
        F.var_pop(ys).alias(f"__vy_{prefix}"),
        ((F.min(xs) == F.max(xs)) | (F.min(ys) == F.max(ys))).alias(f"__flat_{prefix}"),
    ]


def _pearson(prefix: str):
    """Pearson correlation from the moments; NULL below 3 rows or with a constant series.

    The division sits outside the aggregate so the guard really prevents it.
    """
    ok = (F.col(f"n_{prefix}") >= 3) & ~F.col(f"__flat_{prefix}") & (F.col(f"__vx_{prefix}") > 0) & (F.col(f"__vy_{prefix}") > 0)
    return F.when(ok, F.col(f"__cxy_{prefix}") / F.sqrt(F.col(f"__vx_{prefix}") * F.col(f"__vy_{prefix}")))


def weather_visitor_correlation(fact: DataFrame) -> DataFrame:
    """Per region: correlation of monthly visitors with temperature and with precipitation."""
    g = fact.groupBy("region").agg(
        *_pair_moments("tourists_total", "avg_temp_c", "temp"),
        *_pair_moments("tourists_total", "precipitation_mm_sum", "precip"),
    )
    return g.select(
        "region",
        "n_temp",
        _pearson("temp").alias("corr_temp"),
        "n_precip",
        _pearson("precip").alias("corr_precip"),
    )


def monthly_weather_detail(weather_clean: DataFrame) -> DataFrame:
    """Per region and month: days observed, rainy days, extremes and days per temperature bucket."""
    b = F.col("temp_bucket")
    return weather_clean.groupBy("region", "month_start").agg(
        F.count(F.lit(1)).alias("days_observed"),
        F.count_if(F.col("precipitation_mm") > 0).alias("days_with_rain"),
        F.min("min_temp_c").alias("min_temp_c"),
        F.max("max_temp_c").alias("max_temp_c"),
        F.count_if(b == "below_0").alias("days_below_0"),
        F.count_if(b == "0_10").alias("days_0_10"),
        F.count_if(b == "10_20").alias("days_10_20"),
        F.count_if(b == "20_plus").alias("days_20_plus"),
    )


def _extreme(value: str, highest: bool):
    """(dt, value) of the day with the highest/lowest known value; ties go to the earliest day."""
    v = F.col(value)
    day_rank = -F.unix_date("dt") if highest else F.unix_date("dt")
    key = F.when(v.isNotNull(), F.struct(v.alias("v"), day_rank.alias("d")))
    pick = F.max_by if highest else F.min_by
    return pick(F.struct(F.col("dt").alias("dt"), v.alias("v")), key)


def daily_weather_extremes(weather_clean: DataFrame) -> DataFrame:
    """Hottest, coldest and wettest day per region and year (earliest day on ties)."""
    g = weather_clean.groupBy("region", "year").agg(
        _extreme("avg_temp_c", True).alias("hot"),
        _extreme("avg_temp_c", False).alias("cold"),
        _extreme("precipitation_mm", True).alias("wet"),
    )
    return g.select(
        "region",
        "year",
        F.col("hot.dt").alias("hottest_dt"),
        F.col("hot.v").alias("hottest_temp"),
        F.col("cold.dt").alias("coldest_dt"),
        F.col("cold.v").alias("coldest_temp"),
        F.col("wet.dt").alias("wettest_dt"),
        F.col("wet.v").alias("wettest_mm"),
    )


def temperature_anomalies(monthly: DataFrame) -> DataFrame:
    """Monthly temperature against the region's mean for the same calendar month over all years."""
    known = monthly.filter(F.col("avg_temp_c").isNotNull())
    normal = F.avg("avg_temp_c").over(Window.partitionBy("region", F.month("month_start")))
    return known.select(
        "region",
        "month_start",
        "avg_temp_c",
        normal.alias("normal_temp_c"),
    ).withColumn("anomaly_c", F.col("avg_temp_c") - F.col("normal_temp_c"))


def gender_share_trends(tourism: DataFrame) -> DataFrame:
    """Female share of visitors per region and year, over months with a female count and a positive total."""
    rows = tourism.filter(F.col("female_count").isNotNull() & (F.col("tourists_total") > 0))
    g = rows.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("female_count").cast("bigint").alias("female"),
        F.sum("tourists_total").cast("bigint").alias("total"),
    )
    return g.withColumn("female_share", F.col("female") / F.col("total"))


def region_month_panel(tourism: DataFrame, monthly: DataFrame) -> DataFrame:
    """Every region-month with visitor figures, weather or both, with flags for which sides exist."""
    t = tourism.select("region", "month_start", "tourists_total", F.lit(True).alias("has_visitors"))
    w = monthly.select("region", "month_start", "avg_temp_c", "precipitation_mm_sum", F.lit(True).alias("has_weather"))
    j = t.join(w, ["region", "month_start"], "full_outer")
    return j.select(
        "region",
        "month_start",
        "tourists_total",
        "avg_temp_c",
        "precipitation_mm_sum",
        F.coalesce(F.col("has_visitors"), F.lit(False)).alias("has_visitors"),
        F.coalesce(F.col("has_weather"), F.lit(False)).alias("has_weather"),
    )


def visitor_share_by_region(tourism: DataFrame) -> DataFrame:
    """Each region's visitors per year and its share of all regions' visitors that year.

    Both sums are partial aggregates; the per-year totals hold one row per
    year, so the join never gathers a region's rows in one place.
    """
    by_region = tourism.groupBy("year", "region").agg(F.sum("tourists_total").cast("bigint").alias("visitors"))
    by_year = tourism.groupBy("year").agg(F.sum("tourists_total").cast("bigint").alias("year_visitors"))
    return by_region.join(by_year, "year").select(
        "year",
        "region",
        "visitors",
        "year_visitors",
        F.when(F.col("year_visitors") != 0, F.col("visitors") / F.col("year_visitors")).alias("share"),
    )


def _unusual_weather(fact: DataFrame) -> DataFrame:
    """Months with weather beside the ``usual`` visitors of their region and calendar month over all years.

    ``t`` and ``p`` say how much warmer and wetter than usual a month was.
    Groups of a single month or without visitors are left out.
    """
    usual = Window.partitionBy("region", F.month("month_start"))
    return (
        fact.where("avg_temp_c IS NOT NULL")
        .withColumns({"rows": F.count(F.lit(1)).over(usual), "usual": F.avg("tourists_total").over(usual),
                      "t": F.col("avg_temp_c") - F.avg("avg_temp_c").over(usual),
                      "p": F.col("precipitation_mm_sum") - F.avg("precipitation_mm_sum").over(usual)})
        .where("rows >= 2 AND usual > 0")
        .select("region", "month_start", "tourists_total", season(F.month("month_start")).alias("season"), "usual", "t", "p")
    )


def season_adjusted_weather_effect(fact: DataFrame) -> DataFrame:
    """How unusually warm or wet months change visitor numbers, per season.

    Every month is compared with the mean of its region and calendar month
    over all years, visitors as a share of that mean, so that neither a
    region's size nor its season counts as an effect of weather.  One pass
    sums what a least-squares fit through the origin needs.  Coefficients are
    NULL when temperature and rainfall can't be told apart.
    """
    moves = _unusual_weather(fact).select("season", "t", "p", (F.col("tourists_total") / F.col("usual") - 1).alias("v"))
    pairs = {a + b: F.sum(F.col(a) * F.col(b)) for a, b in ("tt", "pp", "tp", "tv", "pv", "vv")}
    sums = moves.groupBy("season").agg(F.count(F.lit(1)).alias("n"), *[c.alias(name) for name, c in pairs.items()])
    fitted = (F.col("vv") > 0) & (F.expr("tt * pp - tp * tp") > F.expr("1e-12D * tt * pp"))
    return (
        sums.where("n >= 12")
        .withColumn("visitors_per_degree", F.when(fitted, F.expr("try_divide(pp * tv - tp * pv, tt * pp - tp * tp)")))
        .withColumn("visitors_per_mm", F.when(fitted, F.expr("try_divide(tt * pv - tp * tv, tt * pp - tp * tp)")))
        .select("season", "n", "visitors_per_degree", "visitors_per_mm",
                F.expr("(visitors_per_degree * tv + visitors_per_mm * pv) / nullif(vv, 0)").alias("r2"))
    )


def weather_adjusted_visitors(fact: DataFrame) -> DataFrame:
    """How many visitors unusual weather brought or cost each region-month, and the figure without them.

    The effect comes from :func:`season_adjusted_weather_effect`; it is NULL,
    as is the adjusted figure, in seasons for which no effect could be fitted.
    """
    effect = season_adjusted_weather_effect(fact).select("season", "visitors_per_degree", "visitors_per_mm")
    brought = F.col("usual") * (F.col("visitors_per_degree") * F.col("t") + F.col("visitors_per_mm") * F.col("p"))
    return _unusual_weather(fact).join(effect, "season", "left").withColumn("weather_visitors", brought).select(
        "region", "month_start", "tourists_total", F.col("usual").alias("usual_visitors"), "weather_visitors",
        (F.col("tourists_total") - F.col("weather_visitors")).alias("adjusted_visitors"))


def implausible_visitor_figures(clean: DataFrame, factor: int = 10, least_others: int = 3) -> DataFrame:
    """Visitor figures that are probably typing or reading errors, with the reasons.

    A figure is compared with the median of the region's other years in the
    same calendar month; ``factor`` stands for one digit too many or too few.
    With fewer than ``least_others`` other years there is no usual figure.
    """
    same_month = Window.partitionBy("region", F.month("month_start"))
    total, usual = F.col("tourists_total"), F.col("usual_visitors")
    figures = F.collect_list(F.struct("month_start", "tourists_total")).over(same_month)
    others = F.array_sort(F.array_compact(F.transform(
        F.filter(figures, lambda r: r["month_start"] != F.col("month_start")), lambda r: r["tourists_total"])))
    middle = lambda shift: F.get("others", F.floor((F.size("others") - shift) / 2).cast("int"))
    reason = lambda name, test: F.when(test, name)
    return (
        clean.withColumn("others", others)
        .withColumn("usual_visitors", F.when(F.size("others") >= least_others, (middle(1) + middle(0)) / F.lit(2.0)))
        .withColumn("reasons", F.array_compact(F.array(
            reason("negative", total < 0),
            reason("part_above_total", F.greatest("female_count", "male_count") > total),
            reason("too_high", (usual > 0) & (total >= factor * usual)),
            reason("too_low", (usual > 0) & (usual >= factor * total)))))
        .where(F.size("reasons") > 0)
        .select("region", "month_start", "tourists_total", "female_count", "male_count", "usual_visitors", "reasons")
    )
