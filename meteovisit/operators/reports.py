"""Visitor reports: from decoded sheet cells to monthly visitor records.

The reports are hand-made spreadsheets: title rows, blank rows and columns,
headers in Ukrainian or English in any order, counts with thousands
separators, months as numbers, names or dates.  A decoded sheet arrives as
a cell table ``file_path, sheet_idx, row_idx, cells`` and every step below
works on all sheets of all files at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteovisit.functions.counts import parse_count
from meteovisit.functions.months import parse_month
from meteovisit.functions.text import contains_any, ulower_trim
from meteovisit.functions.years import base_name, resolve_year, year_from_filename
from meteovisit.operators.ordering import global_row_number

SHEET = ["file_path", "sheet_idx"]
ROW = ["file_path", "sheet_idx", "row_idx"]

# Tokens that make a row the header: it must hold one of each group.
HEADER_YEAR_TOKENS = ["рік", "year"]
HEADER_MONTH_TOKENS = ["місяц", "month"]
HEADER_COUNT_TOKENS = ["кількість", "відвідувач", "visitors"]
# Column roles.  "жін" is written once with a Cyrillic і (U+0456) and once
# with a Latin i, because both spellings occur in typed headers.
FEMALE_TOKENS = ["жін", "жiн", "female", "women"]
MALE_TOKENS = ["чолов", "male", "men"]
YEAR_EXACT = "year"
MONTH_EXACT = "month"

HEADER_SEARCH_ROWS = 10
REPORT_EXTENSIONS = ["xlsx", "xls", "csv"]


# --------------------------------------------------------------- file list
def file_extension(path: Column) -> Column:
    """Lower-cased extension of the base name ('' when there is none)."""
    return F.lower(F.regexp_extract(base_name(path), r"\.([^./]+)$", 1))


def list_report_files(report_files: DataFrame) -> DataFrame:
    """Report files with a known extension and their 1-based ``load_order`` by path (code point order).

    Later files in this order overwrite earlier ones when both report the
    same region and month.  No files gives no rows.
    """
    listed = report_files.withColumn("extension", file_extension(F.col("file_path"))).filter(
        F.col("extension").isin(*REPORT_EXTENSIONS)
    )
    ranked = global_row_number(listed, "file_path", "load_order")
    return ranked.select("file_path", "extension", "size_bytes", "modified_at", "load_order")


def union_reports(*frames: DataFrame) -> DataFrame:
    """Cell tables from several decodes (formats, folders) as one, duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------- compaction
def drop_empty_cells(cells: DataFrame) -> DataFrame:
    """Drop blank rows and blank column positions of each sheet.

    A row is blank when every cell is NULL; a position is blank when it is
    NULL or absent in every row of its sheet.  Kept positions renumber from
    1; shorter rows get NULL there.  Repeated copies of a row collapse.
    The used positions of a sheet are a partial aggregate (a set of column
    numbers), so even a very large sheet sends little over the network.
    """
    # repeated rows are exact copies, so a plain distinct (a hash aggregate) removes them
    rows = cells.select(*ROW, "cells").distinct().filter(F.exists("cells", lambda x: x.isNotNull()))
    used = (
        rows.select(*SHEET, F.posexplode("cells").alias("pos", "cell"))
        .filter(F.col("cell").isNotNull())
        .groupBy(*SHEET)
        .agg(F.array_sort(F.collect_set("pos")).alias("keep"))
    )
    return rows.join(used, SHEET).select(
        *ROW,
        F.transform("keep", lambda p: F.try_element_at(F.col("cells"), p + 1)).alias("cells"),
    )


# ---------------------------------------------------------------- headers
def header_line(cells: Column) -> Column:
    """Non-NULL cells, trimmed and lower-cased, joined by single spaces."""
    return F.array_join(F.transform(F.filter(cells, lambda x: x.isNotNull()), ulower_trim), " ")


def is_header_line(line: Column) -> Column:
    return (
        contains_any(line, HEADER_YEAR_TOKENS)
        & contains_any(line, HEADER_MONTH_TOKENS)
        & contains_any(line, HEADER_COUNT_TOKENS)
    )


def detect_header_rows(compacted: DataFrame, search_rows: int = HEADER_SEARCH_ROWS) -> DataFrame:
    """The header of each sheet: the first of its first ``search_rows`` rows holding a year, month and count token.

    ``row_number() <= n`` becomes a partial window group limit, so each map
    task forwards at most ``n`` rows per sheet.
    """
    w = Window.partitionBy(*SHEET).orderBy("row_idx")
    first_rows = compacted.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= search_rows)
    candidates = first_rows.filter(is_header_line(header_line(F.col("cells"))))
    return candidates.groupBy(*SHEET).agg(
        F.min_by(F.struct(F.col("row_idx").alias("header_row_idx"), F.col("cells").alias("header")), F.col("row_idx")).alias("h")
    ).select(*SHEET, "h.header_row_idx", "h.header")


def _leftmost(flags: Column) -> Column:
    """1-based position of the first true flag, or NULL."""
    pos = F.array_position(F.transform(flags, lambda f: F.coalesce(f, F.lit(False))), True)
    return F.when(pos > 0, pos.cast("int"))


def resolve_column_roles(headers: DataFrame) -> DataFrame:
    """Columns holding year, month, total, female and male counts; sheets without month or total drop out.

    Cells are compared trimmed and lower-cased.  The male role excludes
    cells that carry a female token ("female" contains "male"), and the
    total prefers a count column without a gender token.
    """
    h = F.transform("header", ulower_trim)

    def flags(pred):
        return F.transform(h, pred)

    def female(x):
        return contains_any(x, FEMALE_TOKENS)

    def male(x):
        return contains_any(x, MALE_TOKENS)

    def count(x):
        return contains_any(x, HEADER_COUNT_TOKENS)

    year_pos = _leftmost(flags(lambda x: contains_any(x, ["рік"]) | (x == YEAR_EXACT)))
    month_pos = _leftmost(flags(lambda x: contains_any(x, ["місяц"]) | (x == MONTH_EXACT)))
    plain_total = _leftmost(flags(lambda x: count(x) & ~female(x) & ~male(x)))
    any_total = _leftmost(flags(count))
    female_pos = _leftmost(flags(female))
    male_pos = _leftmost(flags(lambda x: male(x) & ~female(x)))
    roles = headers.select(
        *SHEET,
        "header_row_idx",
        year_pos.alias("year_pos"),
        month_pos.alias("month_pos"),
        F.coalesce(plain_total, any_total).alias("total_pos"),
        female_pos.alias("female_pos"),
        male_pos.alias("male_pos"),
    )
    return roles.filter(F.col("month_pos").isNotNull() & F.col("total_pos").isNotNull())


ROLE_TEXTS = ["year_text", "month_text", "total_text", "female_text", "male_text"]


def extract_rows_with_cells(compacted: DataFrame, roles: DataFrame) -> DataFrame:
    """Rows under each header projected onto the five roles, keeping the compacted cells."""
    joined = compacted.join(roles, SHEET).filter(F.col("row_idx") > F.col("header_row_idx"))
    texts = [
        F.try_element_at(F.col("cells"), F.col(f"{role}_pos")).alias(f"{role}_text")
        for role in ("year", "month", "total", "female", "male")
    ]
    return joined.select(*ROW, *texts, "cells")


def extract_report_rows(compacted: DataFrame, roles: DataFrame) -> DataFrame:
    """Rows under each header projected onto year, month, total, female and male texts."""
    return extract_rows_with_cells(compacted, roles).drop("cells")


# ---------------------------------------------------------------- records
def file_years(report_files: DataFrame) -> DataFrame:
    """``file_path, year``: the fallback year of each file from its base name."""
    return report_files.select("file_path", year_from_filename(F.col("file_path")).alias("year"))


def with_row_values(extracted: DataFrame, years: DataFrame) -> DataFrame:
    """Adds ``month``, ``year`` and the three counts read from the texts."""
    fy = years.select("file_path", F.col("year").alias("__file_year"))
    return extracted.join(fy, "file_path", "left").select(
        *extracted.columns,
        parse_month(F.col("month_text")).alias("month"),
        resolve_year(F.col("year_text"), F.col("__file_year")).alias("year"),
        parse_count(F.col("total_text")).alias("tourists_total"),
        parse_count(F.col("female_text")).alias("female_count"),
        parse_count(F.col("male_text")).alias("male_count"),
    )


def rejection_reason() -> Column:
    """Why a row is not loaded: no_month, no_year or no_total (first that applies), else NULL."""
    return (
        F.when(F.col("month").isNull(), "no_month")
        .when(F.col("year").isNull() | ~F.col("year").between(1, 9999), "no_year")
        .when(F.col("tourists_total").isNull(), "no_total")
    )


def build_monthly_records(valued: DataFrame) -> DataFrame:
    """Rows with a month, a year in 1-9999 and a total become monthly records (zero and negative totals stay)."""
    kept = valued.filter(rejection_reason().isNull())
    return kept.select(
        *ROW,
        F.make_date(F.col("year"), F.col("month"), F.lit(1)).alias("period_month"),
        "tourists_total",
        "female_count",
        "male_count",
    )


def quarantine_report_rows(valued: DataFrame) -> DataFrame:
    """Rows that are not loaded, with the reason and the compacted cells, for a data steward to fix."""
    return valued.withColumn("reason", rejection_reason()).filter(F.col("reason").isNotNull()).select(
        *ROW, "reason", "cells"
    )


def skipped_report_sheets(compacted: DataFrame, headers: DataFrame, roles: DataFrame) -> DataFrame:
    """Sheets with content that yield nothing: ``no_header`` or ``missing_roles``."""
    sheets = compacted.select(*SHEET).distinct()
    unresolved = sheets.join(roles.select(*SHEET), SHEET, "left_anti")
    found = headers.select(*SHEET).withColumn("__has_header", F.lit(True))
    return unresolved.join(found, SHEET, "left").select(
        *SHEET,
        F.when(F.col("__has_header"), "missing_roles").otherwise("no_header").alias("reason"),
    )


def rows_per_file(listed: DataFrame, records: DataFrame) -> DataFrame:
    """Accepted records per listed file, zeros included, before duplicate months are resolved."""
    counts = records.groupBy("file_path").agg(F.count(F.lit(1)).alias("records"))
    return listed.select("file_path").join(counts, "file_path", "left").select(
        "file_path", F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records")
    )


# ----------------------------------------------------------------- regions
def region_lookup(locations: DataFrame) -> DataFrame:
    """``__region_key -> region``: lower-cased, trimmed region names (one spelling per key)."""
    return locations.groupBy(ulower_trim(F.col("region")).alias("__region_key")).agg(
        F.min("region").alias("region")
    )


def file_regions(report_files: DataFrame, locations: DataFrame) -> DataFrame:
    """``file_path, region``: the region tag matched to a known region, in its known spelling; NULL if unmatched."""
    tagged = report_files.select("file_path", ulower_trim(F.col("region_tag")).alias("__region_key"))
    return tagged.join(region_lookup(locations), "__region_key", "left").select("file_path", "region")


def unmatched_region_tags(report_files: DataFrame, locations: DataFrame) -> DataFrame:
    """Files whose region tag is NULL or matches no known region, ignoring case and surrounding spaces."""
    tagged = report_files.select("file_path", "region_tag", ulower_trim(F.col("region_tag")).alias("__region_key"))
    return tagged.join(region_lookup(locations), "__region_key", "left_anti").select("file_path", "region_tag")


# ------------------------------------------------------------- ingest batch
BATCH_ORDER = ["file_path", "sheet_idx", "row_idx"]


def batch_records(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Monthly records with their file's region, ready for the keyed load."""
    return records.join(regions, "file_path", "left")


def batch_winners(batch: DataFrame) -> DataFrame:
    """The last record in (file_path, sheet_idx, row_idx) order for each (region, period_month).

    ``max_by`` runs as a partial aggregate, so a month reported in many
    files does not gather all its records in one task.  NULL regions form
    one group.
    """
    order = F.struct(*[F.col(c) for c in BATCH_ORDER])
    value = F.struct("tourists_total", "female_count", "male_count")
    return batch.groupBy("region", "period_month").agg(F.max_by(value, order).alias("v")).select(
        "period_month", "region", "v.tourists_total", "v.female_count", "v.male_count"
    )


def conflicting_report_values(batch: DataFrame) -> DataFrame:
    """Region-months reported with at least two different totals, and the total the load keeps."""
    order = F.struct(*[F.col(c) for c in BATCH_ORDER])
    grouped = batch.groupBy("region", "period_month").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("file_path").alias("n_files"),
        F.count_distinct("tourists_total").alias("__n_totals"),
        F.min("tourists_total").alias("min_total"),
        F.max("tourists_total").alias("max_total"),
        F.max_by("tourists_total", order).alias("kept_total"),
    )
    return grouped.filter(F.col("__n_totals") >= 2).select(
        "region", "period_month", "n_records", "n_files", "min_total", "max_total", "kept_total"
    )


def report_load_summary(listed: DataFrame, cells: DataFrame, roles: DataFrame, valued: DataFrame) -> DataFrame:
    """Per listed file: sheets, sheets with a usable header, data rows, accepted records and rejects by reason.

    Every count is a partial aggregate keyed by file, and each side of the
    joins holds one row per file.
    """
    sheets = cells.select("file_path", "sheet_idx").distinct().groupBy("file_path").agg(
        F.count(F.lit(1)).alias("sheets")
    )
    usable = roles.groupBy("file_path").agg(F.count(F.lit(1)).alias("usable_sheets"))
    reason = rejection_reason()
    rows = valued.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(reason.isNull()).alias("accepted"),
        F.count_if(reason == "no_month").alias("no_month"),
        F.count_if(reason == "no_year").alias("no_year"),
        F.count_if(reason == "no_total").alias("no_total"),
    )
    counts = ["sheets", "usable_sheets", "data_rows", "accepted", "no_month", "no_year", "no_total"]
    joined = listed.select("file_path", "load_order").join(sheets, "file_path", "left").join(
        usable, "file_path", "left"
    ).join(rows, "file_path", "left")
    return joined.select(
        "file_path", "load_order", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
