import datetime as dt
import os

from pyspark.sql import functions as F

from matchbook.operators import duplicates as DUP
from matchbook.operators import golden as G
from matchbook.schemas import STAGING, STAGING_COLUMNS
from matchbook.sources import export_lines
from matchbook.streaming import incremental as INC

TS = dt.datetime(2026, 3, 1)


def _land(df, folder, seq):
    out = f"{folder}/{seq:05d}"
    df.coalesce(1).write.parquet(out)
    base = 1_700_000_000 + seq * 60
    for root, _d, files in os.walk(out):
        for f in files:
            os.utime(os.path.join(root, f), (base, base))


def _staging_rows(spark, names):
    rows = [[f"{i:08d}"] + [None] * 3 + [n] + [None] * 16 for i, n in enumerate(names)]
    return spark.createDataFrame(rows, STAGING)


def test_golden_and_report_streams_resume(spark, scratch):
    # made-up trade names for the test, with repeats, junk and NULL
    wave1 = ["PADARIA SOL LTDA", "PADARIA SOL", "AB", None, "OFICINA MECANICA", "PADARIA SOLAR"]
    wave2 = ["PADARIA SOL ME", "OFISINA MECANICA", "***", "PADARIA SOL LTDA", "COMERCIO X"]
    landing = f"{scratch}/landing"
    _land(_staging_rows(spark, wave1), landing, 0)
    INC.stream_golden_append(spark, f"{landing}/*", f"{scratch}/golden", f"{scratch}/counter", f"{scratch}/chk_g")
    INC.stream_duplicate_report(spark, f"{scratch}/golden", f"{scratch}/report", f"{scratch}/chk_r", buckets=4)
    _land(_staging_rows(spark, wave2), landing, 1)
    INC.stream_golden_append(spark, f"{landing}/*", f"{scratch}/golden", f"{scratch}/counter", f"{scratch}/chk_g")
    INC.stream_duplicate_report(spark, f"{scratch}/golden", f"{scratch}/report", f"{scratch}/chk_r", buckets=4)
    golden = INC.read_without(spark, f"{scratch}/golden", "batch_id")
    rows = golden.collect()
    accepted = [n for n in wave1 + wave2 if n not in (None, "AB", "***")]
    assert sorted(r["id_golden"] for r in rows) == list(range(1, len(accepted) + 1))
    assert sorted(r["nome_original"] for r in rows) == sorted(accepted)
    want = {tuple(r) for r in DUP.duplicate_report(golden).collect()}
    got = {tuple(r) for r in INC.read_report(spark, f"{scratch}/report").collect()}
    assert got == want and got


def test_staging_stream_matches_batch_load(spark, scratch):
    header = ";".join(STAGING_COLUMNS).encode()
    body = ";".join(['"1"'] * 4 + ['"NOME"'] + ['"x"'] * 16).encode()
    short = ";".join(['"1"'] * 5).encode()
    schema = "file_id string, line_no bigint, raw binary, kind string, arrived_at timestamp"
    landing = f"{scratch}/landing"
    for seq, fid in enumerate(["a.csv", "b.csv"]):
        rows = [(fid, i, bytearray(raw), "establishment", TS) for i, raw in enumerate([header, body, short, body], 1)]
        _land(spark.createDataFrame(rows, schema), landing, seq)
        INC.stream_staging_load(spark, f"{landing}/*", f"{scratch}/stg", f"{scratch}/bad", f"{scratch}/chk")
        INC.stream_reject_counts(spark, f"{scratch}/stg", f"{scratch}/counts", f"{scratch}/chk_c")
    stg = INC.read_without(spark, f"{scratch}/stg", "batch_id")
    assert sorted((r["source_file"], r["source_line"]) for r in stg.collect()) == [
        ("a.csv", 2), ("a.csv", 4), ("b.csv", 2), ("b.csv", 4)]
    counts = {r["source_file"]: (r["loaded"], r["accepted"], r["rejected"])
              for r in spark.read.parquet(f"{scratch}/counts").collect()}
    assert counts == {"a.csv": (2, 2, 0), "b.csv": (2, 2, 0)}
    assert spark.read.parquet(f"{scratch}/bad").filter(F.col("n_fields") == 5).count() == 2


def test_waiting_files_are_loaded_in_one_batch(spark, scratch):
    header = ";".join(STAGING_COLUMNS).encode()
    body = ";".join(['"1"'] * 21).encode()
    schema = "file_id string, line_no bigint, raw binary, kind string, arrived_at timestamp"
    for seq, fid in enumerate(["a.csv", "b.csv", "c.csv"]):
        rows = [(fid, i, bytearray(raw), "establishment", TS) for i, raw in enumerate([header, body, body], 1)]
        _land(spark.createDataFrame(rows, schema), f"{scratch}/landing", seq)
    INC.stream_staging_load(spark, f"{scratch}/landing/*", f"{scratch}/stg", f"{scratch}/bad", f"{scratch}/chk")
    stg = spark.read.parquet(f"{scratch}/stg").select("source_file", "source_line", "batch_id").collect()
    assert sorted(map(tuple, stg)) == [(f"{x}.csv", i, 0) for x in "abc" for i in (2, 3)]


def test_golden_ids_survive_a_replayed_batch(spark, scratch):
    stg = _staging_rows(spark, ["ALFA", "BETA", "GAMA"])
    built = G.build_golden(stg.select(*STAGING_COLUMNS), start=10).golden
    again = G.build_golden(stg.select(*STAGING_COLUMNS), start=10).golden
    assert sorted(r["id_golden"] for r in built.collect()) == [10, 11, 12]
    assert {(r["id_golden"], r["nome_original"]) for r in built.collect()} == {
        (r["id_golden"], r["nome_original"]) for r in again.collect()}


def test_arriving_lines_are_parsed_once(spark, scratch, monkeypatch):
    kept = []
    split = export_lines.by_status
    monkeypatch.setattr(export_lines, "by_status", lambda parsed: kept.append(parsed.storageLevel.useMemory) or split(parsed))
    body = ";".join(['"1"'] * 21).encode()
    rows = [("a.csv", i, bytearray(body), "establishment", TS) for i in (1, 2)]
    _land(spark.createDataFrame(rows, INC.EXPORT_LINES), f"{scratch}/landing", 0)
    INC.stream_staging_load(spark, f"{scratch}/landing/*", f"{scratch}/stg", f"{scratch}/bad", f"{scratch}/chk")
    assert kept == [True] and spark.read.parquet(f"{scratch}/stg").count() == 1


def test_golden_stream_reads_its_input_twice(spark, scratch, monkeypatch):
    stored = []
    replace = INC._replace_partition
    monkeypatch.setattr(INC, "_replace_partition", lambda df, path, column, value: stored.append(path) or replace(df, path, column, value))
    monkeypatch.setattr(INC, "_stored_rows", lambda *place, count=INC._stored_rows: stored.append("count") or count(*place))
    _land(_staging_rows(spark, ["ALFA", "??"]), f"{scratch}/landing", 0)
    INC.stream_golden_append(spark, f"{scratch}/landing/*", f"{scratch}/golden", f"{scratch}/counter", f"{scratch}/chk")
    # Rows are counted where they are stored, not by building them again.
    assert stored == [f"{scratch}/golden", "count", f"{scratch}/counter"]
    assert spark.read.parquet(f"{scratch}/counter").first()["rows"] == 1
