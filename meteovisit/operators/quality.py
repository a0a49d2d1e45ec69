"""Data-quality checks on the marts.

Each check returns its offending rows; an empty result is a pass.  The
report counts failures per check in one Spark job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

@dataclass(frozen=True)
class Check:
    """One data check: ``not_null`` or ``unique`` on ``table.column``, or ``relationship`` from
    ``table.column`` to ``parent.field``."""

    name: str
    kind: str
    table: str
    column: str
    parent: str | None = None
    field: str | None = None


# The ten checks run on every build of the marts.
DEFAULT_CHECKS = [
    Check("not_null_dim_region_region", "not_null", "dim_region", "region"),
    Check("not_null_dim_date_month_start", "not_null", "dim_date", "month_start"),
    Check("not_null_dim_weather_bins_bin_name", "not_null", "dim_weather_bins", "bin_name"),
    Check("not_null_fact_tourism_weather_month_start", "not_null", "fact", "month_start"),
    Check("not_null_fact_tourism_weather_region", "not_null", "fact", "region"),
    Check("unique_dim_region_region", "unique", "dim_region", "region"),
    Check("unique_dim_date_month_start", "unique", "dim_date", "month_start"),
    Check("unique_dim_weather_bins_bin_name", "unique", "dim_weather_bins", "bin_name"),
    Check("relationships_fact_month_start_dim_date", "relationship", "fact", "month_start", "dim_date", "month_start"),
    Check("relationships_fact_region_dim_region", "relationship", "fact", "region", "dim_region", "region"),
]

NOT_NULL_CHECKS = [(c.name, c.table, c.column) for c in DEFAULT_CHECKS if c.kind == "not_null"]
UNIQUE_CHECKS = [(c.name, c.table, c.column) for c in DEFAULT_CHECKS if c.kind == "unique"]
RELATIONSHIP_CHECKS = [(c.name, c.column, c.parent, c.field) for c in DEFAULT_CHECKS if c.kind == "relationship"]



def _as_text(col: Column) -> Column:
    # dates render as yyyy-MM-dd
    return col.cast("string")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """``unique_field, n_records`` for each non-NULL value occurring more than once."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
        .select(_as_text(F.col(column)).alias("unique_field"), "n_records")
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """``from_field`` for each child row whose non-NULL key has no parent row; repeats are kept."""
    keys = parent.select(F.col(field).alias("__parent_key")).filter(F.col("__parent_key").isNotNull())
    orphans = child.filter(F.col(column).isNotNull()).join(
        keys, child[column] == keys["__parent_key"], "left_anti"
    )
    return orphans.select(_as_text(F.col(column)).alias("from_field"))


def null_key_rows(fact: DataFrame) -> DataFrame:
    """One row per fact row and NULL key column, tagged with ``failed_column``."""
    cols = fact.columns
    parts = [
        fact.filter(F.col(c).isNull()).select(F.lit(c).alias("failed_column"), *cols)
        for c in ("month_start", "region")
    ]
    return parts[0].unionByName(parts[1])


def duplicate_key_values(dim_region: DataFrame, dim_date: DataFrame, dim_weather_bins: DataFrame) -> DataFrame:
    """Repeated key values of the three dimensions, one row per check and value."""
    tables = {"dim_region": dim_region, "dim_date": dim_date, "dim_weather_bins": dim_weather_bins}
    parts = [
        check_unique(tables[t], c).select(F.lit(name).alias("check_name"), "unique_field", "n_records")
        for name, t, c in UNIQUE_CHECKS
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_fact_rows(fact: DataFrame, dim_date: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Fact rows whose month or region has no dimension row, one row per fact row and check."""
    tables = {"dim_date": dim_date, "dim_region": dim_region}
    parts = [
        check_relationship(fact, col, tables[parent], field).select(F.lit(name).alias("check_name"), "from_field")
        for name, col, parent, field in RELATIONSHIP_CHECKS
    ]
    return reduce(DataFrame.unionByName, parts)


def run_checks(tables: dict[str, DataFrame], checks=DEFAULT_CHECKS) -> DataFrame:
    """``check_name, failures, should_warn, should_error`` for each check over the named tables.

    Not-null counts of one table share a single scan; unique checks count
    distinct repeated values, not rows; relationship checks count orphan
    rows.  All counts are unioned into one small result (one Spark job).
    """
    parts = []
    by_table: dict[str, list] = {}
    for c in checks:
        if c.kind == "not_null":
            by_table.setdefault(c.table, []).append(c)
        elif c.kind == "unique":
            parts.append(
                check_unique(tables[c.table], c.column).agg(F.count(F.lit(1)).alias("failures"))
                .select(F.lit(c.name).alias("check_name"), "failures")
            )
        elif c.kind == "relationship":
            orphans = check_relationship(tables[c.table], c.column, tables[c.parent], c.field)
            parts.append(orphans.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(c.name).alias("check_name"), "failures"))
        else:
            raise ValueError(f"unknown check kind {c.kind!r}")
    for table, group in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.col(c.column).isNull()).alias(c.name) for c in group])
        stack = ", ".join(f"'{c.name}', `{c.name}`" for c in group)
        parts.append(counts.selectExpr(f"stack({len(group)}, {stack}) as (check_name, failures)"))
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        "check_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") != 0).alias("should_warn"),
        (F.col("failures") != 0).alias("should_error"),
    )


def quality_report(fact: DataFrame, dim_date: DataFrame, dim_region: DataFrame, dim_weather_bins: DataFrame,
                   checks=DEFAULT_CHECKS) -> DataFrame:
    """The checks (by default the ten mart checks) over the mart fact and its three dimensions."""
    tables = {"fact": fact, "dim_date": dim_date, "dim_region": dim_region, "dim_weather_bins": dim_weather_bins}
    return run_checks(tables, checks)
