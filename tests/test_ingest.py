"""Ingestion against a brute-force Python reading of the same feed lines."""

import csv
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from helpers import assert_rows_equal, data_dir, duck
from shiprisk import schemas
from shiprisk.operators import ingest as ING
from shiprisk.plans import ingest as jobs
from shiprisk.sources import feeds

NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def _ts(text):
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}" + (r" \d{2}:\d{2}:\d{2}" if " " in fmt else ""), text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def brute_parse(line, feed_type):
    cols = schemas.FEED_COLUMNS[feed_type]
    fields = next(csv.reader([line]))
    out, bad_col = [], None
    for i, (name, dtype) in enumerate(cols):
        text = fields[i] if i < len(fields) else ""
        text = None if text == "" else text
        if text is None:
            out.append(None)
            continue
        if dtype.typeName() == "double":
            v = float(text) if NUM.fullmatch(text) else None
        elif dtype.typeName() == "timestamp_ntz":
            v = _ts(text)
        else:
            v = text
        if v is None and bad_col is None:
            bad_col = name
        out.append(v)
    count_bad = len(fields) != len(cols)
    reason = "field_count" if count_bad else ("bad_value" if bad_col else None)
    return out, count_bad or bad_col is not None, reason, (None if count_bad else bad_col)


def load(folder):
    manifest = duck("SELECT batch_id, feed_type, path FROM feed_manifest", folder)
    files = {}
    for path, no, line in duck("SELECT path, line_no, line FROM feed_lines ORDER BY path, line_no", folder):
        files.setdefault(path, []).append((no, line))
    return manifest, files


def brute_read(folder, feed_type):
    manifest, files = load(folder)
    rows = []
    for path in sorted({p for _, t, p in manifest if t == feed_type}):
        for no, line in files.get(path, []):
            if no > 1 and line != "":
                vals, bad, _, _ = brute_parse(line, feed_type)
                rows.append((path, no, *vals, bad))
    return rows


def brute_audit(folder):
    manifest, files = load(folder)
    ok_batch = {}
    for b, t, _ in manifest:
        ok_batch[b] = ok_batch.get(b, True) and t in ("shipments", "suppliers")
    out = []
    for b, t, p in manifest:
        if not ok_batch[b]:
            out.append((b, t, p, "rejected", 0, None))
        elif p not in files:
            out.append((b, t, p, "missing", 0, None))
        else:
            data = [line for no, line in files[p] if no > 1 and line != ""]
            nbad = sum(brute_parse(line, t)[1] for line in data)
            out.append((b, t, p, "bad_rows", 0, nbad) if nbad else (b, t, p, "loaded", len(data), 0))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("feed_type,job", [("shipments", jobs.read_shipment_feed),
                                           ("suppliers", jobs.read_supplier_feed)])
def test_read_feed_matches_brute_force(spark, sf, feed_type, job):
    assert_rows_equal(job(spark, data_dir(sf)).collect(), brute_read(data_dir(sf), feed_type))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_audit_matches_brute_force(spark, sf):
    assert_rows_equal(jobs.feed_file_audit(spark, data_dir(sf)).collect(), brute_audit(data_dir(sf)))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_validation_matches_brute_force(spark, sf):
    folder = data_dir(sf)
    manifest, files = load(folder)
    expected = []
    for t in ("shipments", "suppliers"):
        for p in sorted({p for _, tt, p in manifest if tt == t}):
            for no, line in files.get(p, []):
                if no > 1 and line != "":
                    _, bad, reason, col = brute_parse(line, t)
                    if bad:
                        expected.append((t, p, no, line, reason, col))
    got = jobs.feed_row_validation(spark, folder).collect()
    assert_rows_equal(got, expected)
    assert len(expected) > 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_manifest_ingest_matches_audit(spark, sf):
    folder = data_dir(sf)
    audit = brute_audit(folder)
    totals = {}
    for b, t, p, status, rows, _ in audit:
        if status == "loaded":
            f, r = totals.get((b, t), (0, 0))
            totals[(b, t)] = (f + 1, r + rows)
    expected = [(b, t, f, r) for (b, t), (f, r) in totals.items()]
    assert_rows_equal(jobs.ingest_feed_manifest(spark, folder).collect(), expected)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("feed_type,job", [("shipments", jobs.ingest_shipment_feed),
                                           ("suppliers", jobs.ingest_supplier_feed)])
def test_ingest_feed_appends_good_files_once(spark, sf, feed_type, job):
    folder = data_dir(sf)
    rows = brute_read(folder, feed_type)
    bad_paths = {r[0] for r in rows if r[-1]}
    expected = [tuple(r[2:-1]) for r in rows if r[0] not in bad_paths]
    got = job(spark, folder)
    table = schemas.FEED_TABLES[feed_type]
    assert got.columns == [c for c, _ in schemas.TABLE_COLUMNS[table]]
    assert got.select("ingested_at").distinct().count() == 1
    names = [c for c, _ in schemas.FEED_COLUMNS[feed_type]]
    assert_rows_equal(got.select(*names).collect(), expected)


def _feed(spark, entries, files):
    # Made-up feed files for the test.
    manifest = spark.createDataFrame(entries, "batch_id long, feed_type string, path string")
    lines = spark.createDataFrame(
        [(p, i + 1, line) for p, ls in files.items() for i, line in enumerate(ls)],
        "path string, line_no long, line string")
    return manifest, lines


HEADER = "shipment_id,origin,destination,carrier,ship_date,expected_delivery,weight_kg,status,risk_score,supplier_id"
ROW = "SH-{},US,UK,A,2024-01-01 10:00:00,2024-01-03,1.5,DELIVERED,0.2,SUP-1"


def test_small_feeds_edge_cases(spark, tmp_path):
    files = {
        "/f/a.csv": [HEADER, ROW.format(1), ROW.format(2)],
        "/f/b.csv": [HEADER, ROW.format(3), ROW.format(4), ROW.format(5), ""],
        "/f/bad.csv": [HEADER, ROW.format(6).replace("1.5", "12.5kg")],
        "/f/sup.csv": ["﻿supplier_id,supplier_name,region,on_time_rate,defect_rate,avg_lead_time_days,report_date",
                       '007,"Acme ""Best"", Inc.",NA,0.9,0.01,,2024-02-30',
                       '008,Plain,EU,0.9,0.01,4,2024-02-01'],
    }
    entries = [(1, "shipments", "/f/a.csv"), (1, "shipments", "/f/b.csv"), (1, "shipments", "/f/missing.csv"),
               (1, "shipments", "/f/bad.csv"), (2, "shipments", "/f/a.csv"), (2, "suppliers", "/f/sup.csv"),
               (3, "shipments", "/f/a.csv"), (3, "returns", "/f/b.csv")]
    manifest, lines = _feed(spark, entries, files)
    audit = sorted(tuple(r) for r in ING.feed_file_audit(manifest, lines).collect())
    assert ("1", ) != audit[0][:1]
    status = {(b, p): s for b, _, p, s, _, _ in audit}
    assert status[(1, "/f/a.csv")] == "loaded" and status[(1, "/f/missing.csv")] == "missing"
    assert status[(1, "/f/bad.csv")] == "bad_rows" and status[(3, "/f/a.csv")] == "rejected"
    assert status[(2, "/f/sup.csv")] == "bad_rows"
    base = str(tmp_path)
    totals = jobs.ingest_manifest(spark, manifest, lines, f"{base}/s", f"{base}/r", f"{base}/audit",
                                  stamp=dt.datetime(2024, 3, 1))
    assert sorted(tuple(r) for r in totals.collect()) == [(1, "shipments", 2, 5), (2, "shipments", 1, 2)]
    ids = sorted(r[0] for r in spark.read.parquet(f"{base}/s").select("shipment_id").collect())
    assert ids == ["SH-1", "SH-1", "SH-2", "SH-2", "SH-3", "SH-4", "SH-5"]
    sup = feeds.read_feed(manifest, lines, "suppliers").orderBy("line_no").collect()
    assert sup[0].supplier_id == "007" and sup[0].region == "NA"
    assert sup[0].supplier_name == 'Acme "Best", Inc.' and sup[0].report_date is None and sup[0].is_bad
    assert sup[1].report_date == dt.datetime(2024, 2, 1) and not sup[1].is_bad


def test_unknown_type_writes_nothing(spark, tmp_path):
    manifest, lines = _feed(spark, [(9, "shipments", "/f/a.csv"), (9, "Shipments", "/f/a.csv")],
                            {"/f/a.csv": [HEADER, ROW.format(1)]})
    base = str(tmp_path)
    totals = jobs.ingest_manifest(spark, manifest, lines, f"{base}/s", f"{base}/r", f"{base}/audit")
    assert totals.count() == 0
    written = spark.read.schema(schemas.SHIPMENTS).parquet(f"{base}/s").count() \
        if (tmp_path / "s").exists() else 0
    assert written == 0


def test_timestamp_validation(spark):
    df = spark.createDataFrame([("2025-02-30",), ("2025-02-28 23:59:59",), ("2025-13-01",),
                                ("2025-01-01 24:00:00",), ("2024-02-29",), ("2025-01-01 10:00:60",),
                                ("2025-1-01",)], "s string")
    got = [r[0] for r in df.select(feeds.parse_timestamp(F.col("s"))).collect()]
    assert got == [None, dt.datetime(2025, 2, 28, 23, 59, 59), None, None, dt.datetime(2024, 2, 29), None, None]
