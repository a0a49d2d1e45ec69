"""Visitor-report jobs: from the landing folder's decoded cells to staging visitor counts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteovisit.functions.calendar import utc_date
from meteovisit.functions.counts import parse_count
from meteovisit.functions.months import parse_month
from meteovisit.functions.years import year_from_filename as year_in_name
from meteovisit.operators import reports as rp
from meteovisit.operators.upsert import upsert
from meteovisit.sources.tables import LandingTables
from meteovisit.sources.warehouse import Published, Warehouse
from meteovisit.sources.workbooks import decode_with_reasons


@dataclass
class ReportTables:
    """What a load reads, from any source: files, database tables or frames made on the way."""

    report_files: DataFrame
    report_cells: DataFrame
    locations: DataFrame


class ReportFrames:
    """The report chain over one set of tables; every frame is lazy and shared by the jobs.

    With ``persist`` the valued report rows are kept (memory, then disk)
    after their first use, so a job that derives records, rejects and
    per-file counts from them parses the sheets once; call :meth:`release`
    when done.  Lost blocks are recomputed from lineage.
    """

    def __init__(self, tables: LandingTables | ReportTables, persist: bool = False):
        self.t = tables
        self.persist = persist
        self._valued: dict[bool, DataFrame] = {}

    def listed(self) -> DataFrame:
        return rp.list_report_files(self.t.report_files)

    def compacted(self, listed_only: bool = False) -> DataFrame:
        cells = self.t.report_cells
        if listed_only:
            names = self.t.report_files.select("file_path").filter(
                rp.file_extension(F.col("file_path")).isin(*rp.REPORT_EXTENSIONS)
            )
            cells = cells.join(names, "file_path", "left_semi")
        return rp.drop_empty_cells(cells)

    def headers(self, listed_only: bool = False) -> DataFrame:
        return rp.detect_header_rows(self.compacted(listed_only))

    def roles(self, listed_only: bool = False) -> DataFrame:
        return rp.resolve_column_roles(self.headers(listed_only))

    def extracted_with_cells(self, listed_only: bool = False) -> DataFrame:
        return rp.extract_rows_with_cells(self.compacted(listed_only), self.roles(listed_only))

    def valued(self, listed_only: bool = False) -> DataFrame:
        if listed_only not in self._valued:
            df = rp.with_row_values(self.extracted_with_cells(listed_only), rp.file_years(self.t.report_files))
            if self.persist:
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._valued[listed_only] = df
        return self._valued[listed_only]

    def release(self) -> None:
        for df in self._valued.values():
            if self.persist:
                df.unpersist()
        self._valued.clear()

    def records(self, listed_only: bool = False) -> DataFrame:
        return rp.build_monthly_records(self.valued(listed_only))

    def batch(self) -> DataFrame:
        regions = rp.file_regions(self.t.report_files, self.t.locations)
        return rp.batch_records(self.records(listed_only=True), regions)


def list_report_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report files to load (xlsx, xls, csv) with the load order that decides which duplicate wins."""
    return ReportFrames(LandingTables(spark, source_dir)).listed()


def drop_empty_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded sheets without blank rows and blank columns."""
    return ReportFrames(LandingTables(spark, source_dir)).compacted()


def detect_header_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header row of each sheet among its first ten non-blank rows."""
    return ReportFrames(LandingTables(spark, source_dir)).headers()


def resolve_column_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column positions of year, month, total, female and male in each sheet with a usable header."""
    return ReportFrames(LandingTables(spark, source_dir)).roles().drop("header_row_idx")


def extract_report_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data rows under each header, projected onto the five role texts."""
    return ReportFrames(LandingTables(spark, source_dir)).extracted_with_cells().drop("cells")


def build_monthly_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly visitor records read from the report rows."""
    return ReportFrames(LandingTables(spark, source_dir)).records()


def clean_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct count text of the report rows with the whole number it is read as."""
    x = ReportFrames(LandingTables(spark, source_dir)).extracted_with_cells()
    texts = x.select(F.explode(F.array("total_text", "female_text", "male_text")).alias("text"))
    return texts.filter(F.col("text").isNotNull()).distinct().select("text", parse_count(F.col("text")).alias("count"))


def normalise_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct month text of the report rows with the month number it is read as."""
    x = ReportFrames(LandingTables(spark, source_dir)).extracted_with_cells()
    texts = x.select(F.col("month_text").alias("text")).filter(F.col("text").isNotNull()).distinct()
    return texts.select("text", parse_month(F.col("text")).alias("month"))


def year_from_filename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fallback year of each report file, from its base name."""
    files = LandingTables(spark, source_dir).report_files
    return files.select("file_path", year_in_name(F.col("file_path")).alias("year"))


def resolve_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year of every extracted report row: the readable year cell, else the file name's year."""
    return ReportFrames(LandingTables(spark, source_dir)).valued().select(*rp.ROW, "year")


def report_rows_per_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted monthly records per listed report file, zeros included."""
    f = ReportFrames(LandingTables(spark, source_dir))
    return rp.rows_per_file(f.listed(), f.records(listed_only=True))


def quarantine_report_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report rows that were not loaded, with the reason; written to audit.report_quarantine."""
    rows = rp.quarantine_report_rows(ReportFrames(LandingTables(spark, source_dir)).valued())
    p = Warehouse(spark).publish_table(rows, "audit", "report_quarantine")
    return p.read(spark)


def skipped_report_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sheets that yield nothing: no header found, or no month or total column."""
    f = ReportFrames(LandingTables(spark, source_dir))
    return rp.skipped_report_sheets(f.compacted(), f.headers(), f.roles())


def conflicting_report_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region-months reported with different totals, and the total the load keeps."""
    return rp.conflicting_report_values(ReportFrames(LandingTables(spark, source_dir)).batch())


def unmatched_region_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report files whose region tag matches no known region."""
    t = LandingTables(spark, source_dir)
    return rp.unmatched_region_tags(t.report_files, t.locations)


def report_load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listed report file: sheets, usable sheets, data rows, accepted records and rejected rows by reason."""
    f = ReportFrames(LandingTables(spark, source_dir))
    return rp.report_load_summary(f.listed(), f.t.report_cells, f.roles(listed_only=True), f.valued(listed_only=True))


def load_reports(tables: LandingTables | ReportTables, target: DataFrame, wh: Warehouse) -> Published:
    """Upsert all listed reports of ``tables`` into ``target``; published as staging.tourism_monthly.

    Also writes accepted rows per file (audit.report_rows_per_file) and the
    rejected rows (audit.report_quarantine).
    """
    f = ReportFrames(tables, persist=True)
    try:
        wh.publish_table(rp.rows_per_file(f.listed(), f.records(listed_only=True)), "audit", "report_rows_per_file")
        wh.publish_table(rp.quarantine_report_rows(f.valued(listed_only=True)), "audit", "report_quarantine")
        result = upsert(target, rp.batch_winners(f.batch()), ["region", "period_month"])
        return wh.publish_table(result, "staging", "tourism_monthly")
    finally:
        f.release()


def ingest_tourism_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every report of the landing folder into staging.tourism_monthly, upserting on region and month.

    Returns the whole resulting staging table; a rerun on the same input
    gives the same rows except ``loaded_at``.
    """
    t = LandingTables(spark, source_dir)
    return load_reports(t, t.tourism_monthly, Warehouse(spark)).read(spark)


def load_report_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the reports year by year of upload, each delivery into the staging table that the last one left.

    Months whose files have left the folder stay.  A load reads only its own
    delivery's files; audit.report_rows_per_file covers all deliveries.
    """
    t, wh = LandingTables(spark, source_dir), Warehouse(spark)
    delivery = F.year(utc_date(F.col("modified_at")))
    years = [r[0] for r in t.report_files.select(delivery).distinct().collect()]  # at most one per calendar year
    staging, counts = t.tourism_monthly, []
    for year in sorted(years):
        files = t.report_files.where(delivery == year)
        cells = t.report_cells.join(files.select("file_path"), "file_path", "left_semi")
        staging = load_reports(ReportTables(files, cells, t.locations), staging, wh).read(spark)
        counts.append(wh.published("audit", "report_rows_per_file"))
    if counts:
        wh.publish_table(reduce(DataFrame.unionByName, counts), "audit", "report_rows_per_file")
    return staging


def _decoded_uploads(t: LandingTables) -> DataFrame:
    uploads = t.report_uploads.where(rp.file_extension(F.col("file_path")).isin(*rp.REPORT_EXTENSIONS))
    return decode_with_reasons(uploads.withColumnRenamed("file_path", "path"))


def decode_report_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sheet of every uploaded report file (xlsx, xls, csv) as rows of cell texts."""
    return _decoded_uploads(LandingTables(spark, source_dir)).where("reason IS NULL").drop("reason")


def load_report_folder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode real report files (xlsx, xls, csv) and upsert their visitor counts into staging.tourism_monthly.

    Decoded cells are stored once as staging.report_cells.  Files that can't
    be decoded stop nothing; audit.undecodable_reports names them and why.
    """
    t, wh = LandingTables(spark, source_dir), Warehouse(spark)
    decoded = wh.publish_table(_decoded_uploads(t), "staging", "report_cells").read(spark)
    wh.publish_table(decoded.where("reason IS NOT NULL").select("file_path", "reason"), "audit", "undecodable_reports")
    files = t.report_uploads.select("file_path", "region_tag", F.length("content").cast("bigint").alias("size_bytes"), "modified_at")
    cells = decoded.where("reason IS NULL").drop("reason")
    return load_reports(ReportTables(files, cells, t.locations), t.tourism_monthly, wh).read(spark)
