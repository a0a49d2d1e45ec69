"""Report jobs against a brute-force statement of the same rules, on sf0.01 and the odd tables."""

import pytest

from meteovisit.plans import reports
from tests import brute_reports as B
from tests.support import assert_same_rows


@pytest.fixture(scope="module", params=["mid", "odd"])
def src(request, sf_mid, odd_dir):
    return sf_mid if request.param == "mid" else odd_dir


def test_drop_empty_cells(spark, src):
    expected = [(*k, v) for k, v in B.compacted(src).items()]
    assert_same_rows(reports.drop_empty_cells(spark, src).collect(), expected)


def test_detect_header_rows(spark, src):
    expected = [(*k, r, cells) for k, (r, cells) in B.headers(B.compacted(src)).items()]
    assert_same_rows(reports.detect_header_rows(spark, src).collect(), expected)


def test_resolve_column_roles(spark, src):
    expected = [(*k, *v[1:]) for k, v in B.roles(B.headers(B.compacted(src))).items()]
    assert_same_rows(reports.resolve_column_roles(spark, src).collect(), expected)


def test_extract_report_rows(spark, src):
    comp = B.compacted(src)
    expected = [(*k, *texts) for k, (texts, _) in B.extracted(comp, B.roles(B.headers(comp))).items()]
    assert_same_rows(reports.extract_report_rows(spark, src).collect(), expected)


def test_build_monthly_records(spark, src):
    expected = [
        (*k, __import__("datetime").date(v["year"], v["month"], 1), v["total"], v["female"], v["male"])
        for k, v in B.valued(src).items()
        if B.reason(v) is None
    ]
    assert_same_rows(reports.build_monthly_records(spark, src).collect(), expected)


def test_clean_counts(spark, src):
    texts = {t for v in B.valued(src).values() for t in v["texts"][2:] if t is not None}
    assert_same_rows(reports.clean_counts(spark, src).collect(), [(t, B.parse_count(t)) for t in texts])


def test_normalise_months(spark, src):
    texts = {v["texts"][1] for v in B.valued(src).values() if v["texts"][1] is not None}
    assert_same_rows(reports.normalise_months(spark, src).collect(), [(t, B.parse_month(t)) for t in texts])


def test_year_from_filename(spark, src):
    expected = [(r["file_path"], B.year_from_name(r["file_path"])) for r in B.load(src, "report_files")]
    assert_same_rows(reports.year_from_filename(spark, src).collect(), expected)


def test_resolve_years(spark, src):
    expected = [(*k, v["year"]) for k, v in B.valued(src).items()]
    assert_same_rows(reports.resolve_years(spark, src).collect(), expected)


def test_quarantine_report_rows(spark, src):
    expected = [(*k, B.reason(v), v["cells"]) for k, v in B.valued(src).items() if B.reason(v) is not None]
    assert_same_rows(reports.quarantine_report_rows(spark, src).collect(), expected)


def test_skipped_report_sheets(spark, src):
    comp = B.compacted(src)
    hdrs = B.headers(comp)
    rls = B.roles(hdrs)
    sheets = {k[:2] for k in comp}
    expected = [(*s, "missing_roles" if s in hdrs else "no_header") for s in sheets if s not in rls]
    assert_same_rows(reports.skipped_report_sheets(spark, src).collect(), expected)


def test_list_report_files(spark, src):
    assert_same_rows(reports.list_report_files(spark, src).collect(), B.listed_files(src))


def test_report_rows_per_file(spark, src):
    counts = {}
    for rec in B.batch(src):
        counts[rec[0][0]] = counts.get(rec[0][0], 0) + 1
    expected = [(f[0], counts.get(f[0], 0)) for f in B.listed_files(src)]
    assert_same_rows(reports.report_rows_per_file(spark, src).collect(), expected)


def test_unmatched_region_tags(spark, src):
    regions = B.regions_by_file(src)
    expected = [(r["file_path"], r["region_tag"]) for r in B.load(src, "report_files") if regions[r["file_path"]] is None]
    assert_same_rows(reports.unmatched_region_tags(spark, src).collect(), expected)


def _groups(src):
    groups = {}
    for key, region, month, total, female, male in B.batch(src):
        groups.setdefault((region, month), []).append((key, total, female, male))
    return groups


def test_conflicting_report_values(spark, src):
    expected = []
    for (region, month), recs in _groups(src).items():
        totals = {r[1] for r in recs}
        if len(totals) >= 2:
            expected.append((region, month, len(recs), len({r[0][0] for r in recs}), min(totals), max(totals), recs[-1][1]))
    assert_same_rows(reports.conflicting_report_values(spark, src).collect(), expected)


def test_ingest_tourism_reports_upserts_and_is_idempotent(spark, src):
    winners = {k: recs[-1] for k, recs in _groups(src).items()}
    expected = [(m, r, w[1], w[2], w[3]) for (r, m), w in winners.items()]
    for row in B.load(src, "tourism_monthly"):
        if (row["region"], row["period_month"]) not in winners:
            expected.append((row["period_month"], row["region"], row["tourists_total"], row["female_count"], row["male_count"]))
    first = reports.ingest_tourism_reports(spark, src).drop("loaded_at").collect()
    assert_same_rows(first, expected)
    second = reports.ingest_tourism_reports(spark, src).drop("loaded_at").collect()
    assert_same_rows(second, expected)


def test_report_load_summary(spark, src):
    listed = B.listed_files(src)
    files = {f[0] for f in listed}
    comp = B.compacted(src, files)
    rls = B.roles(B.headers(comp))
    valued = B.valued(src, files)
    sheets = {}
    for r in B.load(src, "report_cells"):
        sheets.setdefault(r["file_path"], set()).add(r["sheet_idx"])
    expected = []
    for f in listed:
        path = f[0]
        rows = [v for k, v in valued.items() if k[0] == path]
        reasons = [B.reason(v) for v in rows]
        expected.append((path, f[4], len(sheets.get(path, ())), sum(1 for k in rls if k[0] == path), len(rows),
                         reasons.count(None), reasons.count("no_month"), reasons.count("no_year"), reasons.count("no_total")))
    assert_same_rows(reports.report_load_summary(spark, src).collect(), expected)
