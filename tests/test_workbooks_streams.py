"""Workbook decoding round trip and restartable streaming jobs."""

import os
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.plans import streams
from orderlens.streaming import exports, snapshots

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def make_xlsx(path, rows, shared, second_sheet_rows=None):
    """Writes a minimal workbook: rows are lists of (ref, xml of the cell body, type, style)."""
    def sheet(rs):
        body = []
        for r, cells in rs:
            cs = "".join(f'<c r="{ref}"{f" t={chr(34)}{t}{chr(34)}" if t else ""}{f" s={chr(34)}{s}{chr(34)}" if s else ""}>{x}</c>'
                         for ref, x, t, s in cells)
            body.append(f'<row r="{r}">{cs}</row>')
        return f'<worksheet {NS}><sheetData>{"".join(body)}</sheetData></worksheet>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets><sheet name="Orders" sheetId="1" r:id="rId1"/>'
                                      f'<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst {NS}>{sst}<si><r><t>Ri</t></r><r><t>ch</t></r></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet {NS}><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm"/>'
                                    '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/>'
                                    '</cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", sheet(rows))
        z.writestr("xl/worksheets/sheet2.xml", sheet(second_sheet_rows or [(1, [("A1", "<v>0</v>", "s", None)])]))


SHARED = ["Order No.", "Revenue (MYR)", "Remarks", "SO-1", "N/A", "Vendors"]
ROWS = [
    (1, [("A1", "<v>0</v>", "s", None), ("B1", "<v>1</v>", "s", None), ("D1", "<v>2</v>", "s", None),
         ("E1", "<v>2</v>", "s", None), ("F1", "<v>5</v>", "s", None)]),
    (2, [("A2", "<v>3</v>", "s", None), ("B2", "<v>12.5</v>", None, None), ("C2", "<v>45658.5</v>", None, "1"),
         ("D2", "<is><t>late</t></is>", "inlineStr", None), ("E2", "<v>#DIV/0!</v>", "e", None),
         ("F2", "<v>6</v>", "s", None)]),
    (3, []),
    (4, [("A4", "<v>4</v>", "s", None), ("B4", "<f>1+1</f><v>2</v>", None, None), ("D4", "<v>30</v>", None, "2")]),
    (6, []),
]


def _land(folder, name, table):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def test_incremental_load_survives_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    first = pa.table({"file_id": pa.array([1, 1, 1], pa.int64()), "source_row": pa.array([2, 3, 3], pa.int32()),
                      "order_number": ["A", "B", "B"], "total_revenue": ["5", "x", "x"]})
    _land(landing, "part-0.order_export.parquet", first)
    table, ckpt = os.path.join(scratch, "clean"), os.path.join(scratch, "ckpt")
    stream = spark.readStream.schema(spark.read.parquet(os.path.join(landing, "part-0.order_export.parquet")).schema) \
        .option("pathGlobFilter", "*.order_export.parquet").parquet(landing)
    exports.incremental_clean_load(stream, table, ckpt)
    second = pa.table({"file_id": pa.array([1, 2], pa.int64()), "source_row": pa.array([3, 2], pa.int32()),
                       "order_number": ["B", "C"], "total_revenue": ["x", "1e1"]})
    _land(landing, "part-1.order_export.parquet", second)
    exports.incremental_clean_load(stream, table, ckpt)  # restart on the same checkpoint
    exports.incremental_clean_load(stream, table, ckpt)  # nothing new
    got = sorted((r.file_id, r.source_row, r.order_number, r.total_revenue)
                 for r in spark.read.parquet(table).collect())
    assert got == [(1, 2, "A", 5.0), (1, 3, "B", 0.0), (2, 2, "C", 10.0)]


def test_running_figures_count_each_row_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(landing, "p0.order_export.parquet", pa.table({"order_number": ["A", "A", None], "vendor": ["V", "V", "W"]}))
    stream = spark.readStream.schema("order_number string, vendor string") \
        .option("pathGlobFilter", "*.order_export.parquet").parquet(landing)
    sums = {"rows": F.count(F.lit(1))}
    keys = {"orders": F.col("order_number"), "vendors": F.col("vendor")}
    state = os.path.join(scratch, "state")
    exports.running_figures(stream, sums, keys, state)
    _land(landing, "p1.order_export.parquet", pa.table({"order_number": ["A", "B"], "vendor": ["X", "V"]}))
    exports.running_figures(stream, sums, keys, state)
    r = exports.read_figures(spark, state, ["rows"], ["orders", "vendors"]).first()
    assert (r.rows, r.orders, r.vendors) == (5, 2, 3)
    published = snapshots.read_current(spark, os.path.join(state, "figures")).first()
    assert (published.rows, published.orders, published.vendors) == (5, 2, 3)


def test_snapshot_publish_is_atomic_pointer(spark, scratch):
    root = os.path.join(scratch, "snap")
    snapshots.publish(spark.range(3), root, "v1")
    snapshots.publish(spark.range(5), root, "v2")
    assert snapshots.current_version(root) == "v2"
    assert snapshots.read_current(spark, root).count() == 5


def test_workbook_stream_restart_lists_bad_files_once(spark, scratch):
    from orderlens.streaming.workbooks import binary_file_stream, ingest_workbook_stream

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    make_xlsx(os.path.join(landing, "a.xlsx"), ROWS, SHARED)
    with open(os.path.join(landing, "bad.xlsx"), "wb") as fh:
        fh.write(b"PK\x03\x04 truncated")  # made-up corrupt workbook for the test
    cells, errors, ckpt = (os.path.join(scratch, n) for n in ("cells", "errors", "ckpt"))
    ingest_workbook_stream(binary_file_stream(spark, landing), cells, errors, ckpt)
    make_xlsx(os.path.join(landing, "b.xlsx"), ROWS[:2], SHARED)
    ingest_workbook_stream(binary_file_stream(spark, landing), cells, errors, ckpt)
    ingest_workbook_stream(binary_file_stream(spark, landing), cells, errors, ckpt)
    landed = spark.read.parquet(cells)
    per_file = {os.path.basename(r.path): r.n for r in landed.groupBy("path").agg(F.count("*").alias("n")).collect()}
    assert per_file == {"a.xlsx": 7, "b.xlsx": 5}
    assert landed.select("path", "source_row", "position").distinct().count() == landed.count()
    assert [os.path.basename(r.path) for r in spark.read.parquet(errors).collect()] == ["bad.xlsx"]


def test_vendor_totals_upsert_across_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(landing, "p0.order_export.parquet", pa.table({
        "vendor": ["V", "V", None], "total_revenue": ["10", "2.5", "x"], "margin": ["1", "1", "1"],
        "delivery_status": ["red", None, None], "refund_amount": ["0", "3", None]}))
    schema = "vendor string, total_revenue string, margin string, delivery_status string, refund_amount string"
    def stream():
        return exports.clean_order_lines_stream(spark, landing, schema)
    out, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    exports.vendor_totals_stream(stream(), out, ckpt)
    _land(landing, "p1.order_export.parquet", pa.table({
        "vendor": ["V", "W"], "total_revenue": ["1", "4"], "margin": [" 2 ", "N/A"],
        "delivery_status": [" Red ", "green"], "refund_amount": ["1", "0"]}))
    exports.vendor_totals_stream(stream(), out, ckpt)
    exports.vendor_totals_stream(stream(), out, ckpt)
    got = {r.vendor: (r.rows, r.revenue, r.margin, r.late_rows, r.refund_rows)
           for r in snapshots.read_current(spark, out).collect()}
    assert got == {"V": (3, 13.5, 4.0, 2, 2), None: (1, 0.0, 1.0, 0, 0), "W": (1, 4.0, 0.0, 0, 0)}


def _commits(checkpoint):
    return [n for n in os.listdir(os.path.join(checkpoint, "commits")) if n.isdigit()]


@pytest.mark.parametrize("job, checkpoint", [
    ("streaming_overall_metrics", "checkpoints/keys"),
    ("streaming_operational_risk", "checkpoints/totals"),
    ("streaming_vendor_totals", "checkpoint"),
    ("incremental_export_load", "checkpoint"),
])
def test_small_files_share_a_batch(spark, tmp_path, monkeypatch, job, checkpoint):
    for i in range(3):
        cells = {c: pa.array([None, None], pa.string()) for c in schema.TEXT_COLUMNS}
        cells |= {"order_number": [f"O{i}", "O"], "customer_id": ["C", f"C{i}"], "vendor": [f"V{i % 2}", None], "total_revenue": ["2.5", str(i)],
                  "refund_amount": ["1", "0"], "late_reason": [None, "rain"]}
        _land(tmp_path / "order_export.parquet", f"{i}.parquet",
              pa.table({"file_id": pa.array([i, 7], pa.int64()), "source_row": pa.array([2, 2 + i], pa.int32()), **cells}))
    results = []
    for run, most_bytes in (("together", streams.BYTES_PER_TRIGGER), ("apart", 1)):
        monkeypatch.setattr(streams, "BYTES_PER_TRIGGER", most_bytes)
        monkeypatch.setattr(streams, "fresh_job_dir", lambda _, name, run=run: str(tmp_path / run / name))
        found = getattr(streams, job)(spark, str(tmp_path)).collect()
        results.append((sorted(map(str, found)), len(_commits(tmp_path / run / job / checkpoint))))
    (together, few), (apart, many) = results
    assert few < 3 <= many
    assert together == apart


def test_key_counts_are_written_by_one_task(spark, tmp_path):
    keys = {k: F.col(k) for k in ("a", "b", "c", "d")}
    for i in range(2):
        _land(tmp_path / "rows.parquet", f"{i}.parquet", pa.table({k: [f"{k}{i}", f"{k}{i + 1}", None] for k in keys}))
    rows = exports.file_stream(spark, str(tmp_path), "rows", max_files_per_trigger=1)
    exports.running_figures(rows, {"rows": F.count(F.lit(1))}, keys, str(tmp_path / "state"))
    assert exports.read_figures(spark, str(tmp_path / "state"), ["rows"], list(keys)).collect() == [(6, 3, 3, 3, 3)]
    versions = list((tmp_path / "state" / "keys").glob("batch-*"))
    assert len(versions) >= 2 and all(len(list(v.glob("*.parquet"))) == 1 for v in versions)
