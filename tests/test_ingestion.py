"""Landing-file ingestion over a small made-up landing folder."""

import os

import pytest
from pyspark.sql import functions as F

from tests.rows import BASE
from tillstar.plans import bronze, pipeline
from tillstar.plans.bronze import (
    Warehouse, ingest_landing, read_audit, read_bronze, read_ledger,
)
from tillstar.schema import CONTRACT_COLUMNS
from tillstar.sources import landing
from tillstar.streaming.landing_stream import start_landing_stream

HEADER = ",".join(CONTRACT_COLUMNS)


def _line(overrides, names=CONTRACT_COLUMNS):
    values = {c: "" for c in names}
    values.update(overrides)
    return ",".join(values[c] for c in names)


def _write(root, rel, lines, mtime):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def _landing(root):
    """Made-up landing files covering the gates."""
    reordered = list(reversed(CONTRACT_COLUMNS))
    padded = ",".join(f" {c.upper()} " for c in CONTRACT_COLUMNS)
    no_ratings = [c for c in CONTRACT_COLUMNS if c != "ratings"]
    _write(root, "landing/retail_20240101_000001.csv",
           [HEADER, _line({"transaction_id": "1", "name": '"Lark, Ada;"', "amount": '"1,200.50"'}),
            _line({"transaction_id": "2", "email": '""', "products": '"say ""hi"""'})], 1_700_000_000)
    _write(root, "landing/retail_20240101_000002.csv",
           [",".join(reordered), _line({"transaction_id": "3", "age": "35.0"}, reordered)],
           1_700_000_100)
    _write(root, "landing/retail_20240101_000003.csv",
           [padded, _line({"transaction_id": "4"})], 1_700_000_200)
    _write(root, "landing/retail_20240101_000004.csv",
           [",".join(no_ratings), _line({"transaction_id": "5"}, no_ratings)], 1_700_000_300)
    _write(root, "landing/retail_20240101_000005.csv",
           [HEADER + ",coupon", _line({"transaction_id": "6", "coupon": "X"},
                                      CONTRACT_COLUMNS + ("coupon",))], 1_700_000_400)
    _write(root, "landing/Retail_20240101_000006.csv",
           [HEADER, _line({"transaction_id": "7"})], 1_700_000_500)
    _write(root, "landing/retail_20240101_000007.csv", [HEADER], 1_700_000_600)
    _write(root, "landing/archive/retail_20240101_000008.csv",
           [HEADER, _line({"transaction_id": "8"})], 1_700_000_700)
    _write(root, "landing/notes.txt", ["made-up notes"], 1_700_000_800)


def test_batch_ingestion_gates_audit_and_rerun(spark, scratch):
    root = os.path.join(scratch, "in")
    _landing(root)
    wh = Warehouse(os.path.join(scratch, "wh"))
    report = ingest_landing(spark, root, wh)
    assert report.files == 7 and report.failed == []
    loaded = {r.transaction_id: r for r in read_bronze(spark, wh).collect()}
    assert set(loaded) == {1, 2, 3, 4, 6}
    assert loaded[1].name == "Lark Ada" and loaded[1].amount == "1,200.50"
    assert loaded[2].email == "" and loaded[2].products == 'say "hi"' and loaded[2].phone is None
    assert loaded[3].age == 35
    assert loaded[1].source_file == "retail_20240101_000001.csv"
    audit = {r.source_file: (r.rows_read, r.rows_written, r.errors, r.message)
             for r in read_audit(spark, wh).collect()}
    assert audit["retail_20240101_000001.csv"] == (2, 2, 0, "OK")
    assert audit["retail_20240101_000004.csv"][:3] == (1, 0, 1)
    assert "ratings" in audit["retail_20240101_000004.csv"][3]
    assert audit["retail_20240101_000005.csv"][:3] == (1, 1, 1)
    assert audit["Retail_20240101_000006.csv"] == (0, 0, 1, "Invalid filename")
    assert audit["retail_20240101_000007.csv"] == (0, 0, 0, "OK")
    assert len(audit) == 7
    quarantined = os.listdir(os.path.join(wh.quarantine_files, "bad_schema"))
    assert sorted(quarantined) == ["retail_20240101_000004.csv", "retail_20240101_000005.csv"]
    assert os.listdir(os.path.join(wh.quarantine_files, "invalid_name")) == [
        "Retail_20240101_000006.csv"]
    # A rerun finds nothing new and writes nothing.
    again = ingest_landing(spark, root, wh)
    assert again.files == 0
    assert read_bronze(spark, wh).count() == 5
    assert read_audit(spark, wh).count() == 7
    assert read_ledger(spark, wh).count() == 7
    # A file changed after loading is new again.
    _write(root, "landing/retail_20240101_000001.csv",
           [HEADER, _line({"transaction_id": "11"})], 1_700_001_000)
    third = ingest_landing(spark, root, wh)
    assert third.files == 1
    assert read_bronze(spark, wh).where(F.col("transaction_id") == 11).count() == 1


def test_restart_loads_each_file_once(spark, scratch):
    root = os.path.join(scratch, "in")
    _landing(root)
    wh = Warehouse(os.path.join(scratch, "wh"))
    ingest_landing(spark, root, wh, only_paths=["landing/retail_20240101_000001.csv"])
    ingest_landing(spark, root, wh)
    ingest_landing(spark, root, wh)
    ids = sorted(r.transaction_id for r in read_bronze(spark, wh).collect())
    assert ids == [1, 2, 3, 4, 6]


def test_stream_equals_batch(spark, scratch):
    root = os.path.join(scratch, "in")
    _landing(root)
    wh = Warehouse(os.path.join(scratch, "wh"))
    checkpoint = os.path.join(scratch, "ckpt")
    start_landing_stream(spark, root, wh, checkpoint).awaitTermination()
    start_landing_stream(spark, root, wh, checkpoint).awaitTermination()
    ids = sorted(r.transaction_id for r in read_bronze(spark, wh).collect())
    assert ids == [1, 2, 3, 4, 6]
    _write(root, "landing/retail_20240102_000001.csv",
           [HEADER, _line({"transaction_id": "12"})], 1_700_002_000)
    start_landing_stream(spark, root, wh, checkpoint).awaitTermination()
    ids = sorted(r.transaction_id for r in read_bronze(spark, wh).collect())
    assert ids == [1, 2, 3, 4, 6, 12]


def test_scan_binds_by_name(spark, scratch):
    root = os.path.join(scratch, "in")
    _landing(root)
    files = landing.read_headers(landing.list_landing_files(spark, root), root)
    pairs = [(r.file_path, r.header) for r in files.collect() if r.header]
    rows = {r.transaction_id: r for r in landing.scan_csv(spark, root, pairs).collect()}
    assert rows["3"].age == "35.0"
    assert rows["5"].ratings is None
    assert "8" not in rows


def test_column_orders_share_one_scan(spark, scratch):
    root = os.path.join(scratch, "in")
    orders = [CONTRACT_COLUMNS[i:] + CONTRACT_COLUMNS[:i] for i in range(5)]
    for i, names in enumerate(orders):
        _write(root, f"landing/retail_20240101_00000{i}.csv",
               [",".join(names), _line({"transaction_id": str(i), "city": f"City {i}"}, names)], 1_700_000_000)
    pairs = [(f"landing/retail_20240101_00000{i}.csv", ",".join(names)) for i, names in enumerate(orders)]
    scans = list(landing.scan_csv_groups(spark, root, pairs))
    assert [sorted(paths) for paths, _ in scans] == [[path for path, _ in pairs]]
    rows = scans[0][1].collect()
    assert sorted((r.transaction_id, r.city, r.line_no, r.name) for r in rows) == [
        (str(i), f"City {i}", 2, None) for i in range(5)]


def test_pad_mode_loads_files_missing_columns(spark, scratch):
    root = os.path.join(scratch, "in")
    _landing(root)
    wh = Warehouse(os.path.join(scratch, "wh"))
    ingest_landing(spark, root, wh, on_missing="pad")
    loaded = {r.transaction_id: r for r in read_bronze(spark, wh).collect()}
    assert set(loaded) == {1, 2, 3, 4, 5, 6}
    assert loaded[5].ratings is None
    audit = {r.source_file: (r.rows_read, r.rows_written, r.errors)
             for r in read_audit(spark, wh).collect()}
    assert audit["retail_20240101_000004.csv"] == (1, 1, 1)


def test_watermark_selection(spark, scratch):
    import datetime as dt
    root = os.path.join(scratch, "in")
    _landing(root)
    manifest = landing.list_landing_files(spark, root)
    every = landing.files_after_watermark(manifest, None).count()
    later = landing.files_after_watermark(
        manifest, dt.datetime.fromtimestamp(1_700_000_300, dt.timezone.utc)).count()
    assert every == 7 and later == 3


def _ids(spark, wh):
    return sorted(r.transaction_id for r in read_bronze(spark, wh).collect())


def _stop_at(monkeypatch, module, path):
    """Makes the next write to ``path`` fail, as if the job were stopped there."""
    write = module.write_table

    def failing(df, target, *args, **kwargs):
        if target == path:
            raise RuntimeError("stopped")
        return write(df, target, *args, **kwargs)

    monkeypatch.setattr(module, "write_table", failing)


def test_stop_before_the_ledger_loads_nothing_twice(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "in")
    _landing(root)
    wh = Warehouse(os.path.join(scratch, "wh"))
    with monkeypatch.context() as patch:
        _stop_at(patch, bronze, wh.ledger)
        with pytest.raises(RuntimeError, match="stopped"):
            ingest_landing(spark, root, wh)
    assert _ids(spark, wh) == []
    ingest_landing(spark, root, wh)
    assert _ids(spark, wh) == [1, 2, 3, 4, 6]


def test_a_vanished_file_fails_alone(spark, scratch):
    root = os.path.join(scratch, "in")
    _landing(root)
    wh = Warehouse(os.path.join(scratch, "wh"))
    manifest = landing.list_landing_files(spark, root).checkpoint()
    os.rename(os.path.join(root, "landing/retail_20240101_000001.csv"), os.path.join(root, "away.csv"))
    report = ingest_landing(spark, root, wh, manifest=manifest)
    assert report.failed == ["landing/retail_20240101_000001.csv"] and _ids(spark, wh) == [3, 4, 6]
    audit = {r.source_file: r for r in read_audit(spark, wh).collect()}
    assert audit["retail_20240101_000001.csv"].errors == 1
    assert audit["retail_20240101_000001.csv"].message.startswith("Failed: ")
    os.rename(os.path.join(root, "away.csv"), os.path.join(root, "landing/retail_20240101_000001.csv"))
    ingest_landing(spark, root, wh)
    assert _ids(spark, wh) == [1, 2, 3, 4, 6]


def test_silver_catches_up_after_a_failure(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "in")
    wh = Warehouse(os.path.join(scratch, "wh"))
    rows = [{**BASE, "transaction_id": str(i), "customer_id": str(i)} for i in range(1, 5)]
    _write(root, "landing/wrong_name.csv", [HEADER], 1_700_000_000)
    assert pipeline.landing_to_star(spark, root, wh) is None
    _write(root, "landing/retail_20240101_000001.csv", [HEADER, *map(_line, rows[:2])], 1_700_000_000)
    with monkeypatch.context() as patch:
        _stop_at(patch, pipeline, wh.path("silver_batches"))
        with pytest.raises(RuntimeError, match="stopped"):
            pipeline.landing_to_star(spark, root, wh)
    with monkeypatch.context() as patch:
        patch.setattr(pipeline, "silver_job", lambda *a, **k: 1 / 0)
        _write(root, "landing/retail_20240101_000002.csv", [HEADER, *map(_line, rows[2:])], 1_700_000_100)
        with pytest.raises(ZeroDivisionError):
            pipeline.landing_to_star(spark, root, wh)
    pipeline.landing_to_star(spark, root, wh)
    assert pipeline.landing_to_star(spark, root, wh) is None
    assert sorted(r.transaction_id for r in pipeline.read_fact(spark, wh).collect()) == [1, 2, 3, 4]


def test_stream_loads_late_old_files(spark, scratch):
    root = os.path.join(scratch, "in")
    _landing(root)
    wh = Warehouse(os.path.join(scratch, "wh"))
    checkpoint = os.path.join(scratch, "ckpt")
    start_landing_stream(spark, root, wh, checkpoint).awaitTermination()
    _write(root, "landing/retail_20230901_000001.csv", [HEADER, _line({"transaction_id": "13"})], 1_690_000_000)
    start_landing_stream(spark, root, wh, checkpoint).awaitTermination()
    assert _ids(spark, wh) == [1, 2, 3, 4, 6, 13]


def test_line_numbers_of_split_files_and_quoted_line_breaks(spark, scratch):
    root = os.path.join(scratch, "in")
    long = [_line({"transaction_id": str(i), "address": "x" * (i % 90)}) for i in range(3000)]
    _write(root, "landing/retail_20240101_000001.csv", [HEADER, *long], 1_700_000_000)
    with_break = [_line({"transaction_id": "1"}), _line({"transaction_id": "2", "address": '"Main St 1\nFloor 2"'}),
                  _line({"transaction_id": "3", "products": '"a\nb,""c"""'}), _line({"transaction_id": "4"})]
    _write(root, "landing/retail_20240101_000002.csv", [HEADER, *with_break], 1_700_000_000)
    coupon = (*CONTRACT_COLUMNS, "coupon")
    _write(root, "landing/retail_20240101_000003.csv",
           [",".join(coupon), *(_line({"transaction_id": i, "coupon": c}, coupon) for i, c in (("1", ""), ("2", '"x\ny"'), ("3", "z")))],
           1_700_000_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        wh = Warehouse(os.path.join(scratch, "wh"))
        ingest_landing(spark, root, wh)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = read_bronze(spark, wh, "line_no").collect()
    lines = {name: {r.line_no: r for r in rows if r.source_file == f"retail_20240101_{name}.csv"}
             for name in ("000001", "000002", "000003")}
    assert len(rows) == 3007
    assert {n: r.transaction_id for n, r in lines["000001"].items()} == {i + 2: i for i in range(3000)}
    assert {n: r.transaction_id for n, r in lines["000002"].items()} == {2: 1, 3: 2, 4: 3, 5: 4}
    assert lines["000002"][3].address == "Main St 1\nFloor 2" and lines["000002"][4].products == 'a\nb,"c"'
    assert {n: r.transaction_id for n, r in lines["000003"].items()} == {2: 1, 3: 2, 4: 3}


def test_equal_times_go_to_the_line_further_down(spark, scratch):
    root = os.path.join(scratch, "in")
    rows = [_line({**{c: BASE[c] for c in ("customer_id", "email", "gender", "income", "payment_method", "ratings")},
                   "transaction_id": str(i % 500), "date": "2023-01-05", "total_purchases": str(i)}) for i in range(2000)]
    _write(root, "landing/retail_20240101_000001.csv", [HEADER, *rows], 1_700_000_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        result = pipeline.landing_to_star(spark, root, Warehouse(os.path.join(scratch, "wh")))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    fact = spark.read.parquet(result.fact_path).collect()
    assert {r.transaction_id: r.total_purchases for r in fact} == {i: 1500 + i for i in range(500)}
