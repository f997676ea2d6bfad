import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchbook.schemas import STAGING, STAGING_COLUMNS
from matchbook.sources import csv_files, export_lines
from matchbook.plans import jobs

TS = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _row(name, cep="01234-567", n=21):
    vals = [f"v{i}" for i in range(n)]
    if n >= 5:
        vals[4] = name
    if n >= 19:
        vals[18] = cep
    return vals


def _line(fields):
    return ";".join(fields).encode("utf-8")


def _lines(spark, files):
    rows = []
    for file_id, kind, lines in files:
        for i, raw in enumerate(lines, 1):
            rows.append((file_id, i, bytearray(raw), kind, TS))
    return spark.createDataFrame(rows, "file_id string, line_no bigint, raw binary, kind string, arrived_at timestamp")


def test_round_trip_keeps_values(spark, small, scratch):
    # made-up values for the test: spaces, tabs, quotes, NUL-free odd text
    odd = [["  lead", "trail  ", "a\tb", 'x"y\\', "", None, "ÇÃÉ", "é" * 3000, "l1\nl2"] + [None] * 12]
    df = spark.createDataFrame(odd, STAGING).unionByName(jobs.staging(spark, small))
    csv_files.write_quoted_csv(df, f"{scratch}/csv")
    back = csv_files.read_quoted_csv(spark, f"{scratch}/csv")
    want = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in STAGING_COLUMNS])
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    text = spark.read.text(f"{scratch}/csv").first()[0]
    assert text.startswith('"cnpj_basico";"cnpj_ordem"')


def test_export_lines_parse(spark):
    header = _line(STAGING_COLUMNS)
    good = _line(['"00000001"', '"0001"'] + ['"x"'] * 2 + ['"PADARIA ""SOL"""'] + ['""'] * 13 + ['"01.234-567"', "", '"7107"'])
    multi_a = _line(['"00000002"', '"0001"'] + ['"x"'] * 2 + ['"LINHA UM'])
    multi_b = _line(['LINHA DOIS"'] + ['"y"'] * 16)
    short = _line(['"3"'] * 20)
    latin = ";".join(['"4"'] * 4 + ['"AÇÃO"'] + ['"z"'] * 16).encode("latin-1")
    crlf = _line(['"5"'] * 4 + ['"N\x00L"'] + ['"z"'] * 16) + b"\r"
    lines = _lines(spark, [("f1.csv", "establishment", [header, good, multi_a, multi_b, short, latin, crlf])])
    rows, bad = export_lines.staging_rows(lines)
    got = {r["source_line"]: r for r in rows.collect()}
    assert sorted(got) == [2, 3, 6, 7]
    assert got[2]["nome_fantasia"] == 'PADARIA "SOL"'
    assert got[2]["cnpj_dv"] == "x" and got[2]["situacao_cadastral"] == "" and got[2]["uf"] is None
    assert got[3]["nome_fantasia"] == "LINHA UM\nLINHA DOIS"
    assert got[6]["nome_fantasia"] == "AÇÃO"
    assert got[7]["nome_fantasia"] == "N L" and got[7]["municipio"] == "z"
    assert [(r["source_line"], r["n_fields"]) for r in bad.collect()] == [(5, 20)]
    audit = export_lines.audit_by_file(lines).first()
    assert (audit["physical_lines"], audit["data_records"], audit["loaded"], audit["quarantined"]) == (7, 5, 4, 1)
    assert (audit["latin1_lines"], audit["nul_bytes"], audit["crlf"]) == (1, 1, True)


def test_parity_carries_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(export_lines, "BLOCK_LINES", 2)
    header = _line(STAGING_COLUMNS)
    a = _line(['"1"'] * 4 + ['"START'])
    b = b"middle"
    c = b"more"
    d = _line(['END"'] + ['"q"'] * 16)
    e = _line(['"2"'] * 21)
    lines = _lines(spark, [("g.csv", "establishment", [header, a, b, c, d, e])])
    rows, bad = export_lines.staging_rows(lines)
    got = {r["source_line"]: r["nome_fantasia"] for r in rows.collect()}
    assert got == {2: "START\nmiddle\nmore\nEND", 6: "2"}
    assert bad.count() == 0


def test_company_files_pad_and_pick_columns(spark):
    header = ";".join(['"CNPJ_BASICO"', '"Razão Social"', '"nat"', '"q"', '"Capital"', '"porte"', '"ente"']).encode("latin-1")
    short = _line(['"1"', '"ALFA"'])
    longer = _line(['"2"', '"BETA"', "", '""', '"10,00"', '"01"', '"x"', '"extra"'])
    lines = _lines(spark, [("c.csv", "company", [header, short, longer])])
    got = {r["source_line"]: r for r in export_lines.company_rows(lines).collect()}
    assert got[2]["razao_social"] == "ALFA" and got[2]["ente_federativo"] == ""
    assert got[3]["capital_social"] == "10,00" and got[3]["natureza_juridica"] == ""
    assert got[2]["name_column"] == "Razão Social" and got[2]["money_column"] == "Capital"
    assert export_lines.files_without_header(lines) == []


def test_load_staging_reads_csv_options(spark, scratch):
    path = f"{scratch}/in.csv"
    with open(path, "wb") as fh:
        fh.write(b";".join(c.encode() for c in STAGING_COLUMNS) + b"\n")
        fh.write(b'"1";;"x""y\\";"a"' + b';"n\x00l"' + b';""' * 16 + b"\n")
    df = csv_files.scrub_nul_bytes(csv_files.load_staging(spark, path))
    row = df.first()
    assert row["cnpj_ordem"] is None and row["cnpj_dv"] == 'x"y\\' and row["nome_fantasia"] == "n l"
    assert row["situacao_cadastral"] == ""


def _python_records(lines_rows):
    """Records of each file by Python's csv module: an independent parse."""
    import csv
    import io

    by_file = {}
    for r in lines_rows:
        by_file.setdefault(r["file_id"], []).append(r)
    out = {}
    for fid, rows in by_file.items():
        rows.sort(key=lambda r: r["line_no"])
        texts = []
        for r in rows:
            raw = bytes(r["raw"])
            try:
                t = raw.decode("utf-8")
            except UnicodeDecodeError:
                t = raw.decode("latin-1")
            texts.append(t[:-1] if t.endswith("\r") else t)
        reader = csv.reader(io.StringIO("\n".join(texts)), delimiter=";", quotechar='"', doublequote=True,
                            strict=False)
        while True:
            start = reader.line_num + 1
            try:
                rec = next(reader)
            except StopIteration:
                break
            out[(fid, start)] = [v.replace("\x00", " ") for v in rec]
    return out


def test_export_parse_matches_python_csv(spark, data_root):
    import os

    for folder in ("sf0.001", "odd"):
        lines = spark.read.parquet(os.path.join(data_root, folder, "export_lines.parquet"))
        est = lines.filter(F.col("kind") == "establishment")
        want = {k: v for k, v in _python_records(est.collect()).items() if k[1] != 1}
        rows, bad = export_lines.staging_rows(est)
        got = {(r["source_file"], r["source_line"]): ["" if r[c] is None else r[c] for c in STAGING_COLUMNS]
               for r in rows.collect()}
        quarantined = {(r["source_file"], r["source_line"]): r["n_fields"] for r in bad.collect()}
        assert {k for k, v in want.items() if len(v) == 21} == set(got), folder
        assert {k: len(v) for k, v in want.items() if len(v) != 21} == quarantined, folder
        for k, v in got.items():
            assert v == want[k], (folder, k)


def test_mixed_encoding_files(spark, scratch):
    # made-up company rows for the test, one line in Latin-1
    with open(f"{scratch}/a.csv", "wb") as fh:
        fh.write('"CNPJ";"Razão"\n'.encode("utf-8"))
        fh.write('"1";"AÇÃO"\n'.encode("latin-1"))
        fh.write('"2";"AÇÃO"\r\n'.encode("utf-8"))
        fh.write('"3"\n'.encode("utf-8"))
    with open(f"{scratch}/b.csv", "wb") as fh:
        fh.write('"CNPJ";"Razão"\n"4";"X;Y";"extra"\n'.encode("utf-8"))
    df = csv_files.read_mixed_encoding(spark, scratch)
    assert df.columns == ["CNPJ", "Razão"]
    assert sorted(tuple(r) for r in df.collect()) == [("1", "AÇÃO"), ("2", "AÇÃO"), ("3", ""), ("4", "X;Y")]


def test_read_delimited_pads_short_records(spark, scratch):
    with open(f"{scratch}/d.csv", "w", encoding="utf-8") as fh:
        fh.write('"a";"b";"c"\n"1";"2";"3"\n"4"\n"5";"6";"7";"8"\n')
    rows = sorted(tuple(r) for r in csv_files.read_delimited(spark, f"{scratch}/d.csv").collect())
    assert rows == [("1", "2", "3"), ("4", "", ""), ("5", "6", "7")]


def test_read_delimited_refuses_empty_files(spark, scratch):
    for name, content in (("empty", ""), ("blank", "\n\n")):
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as fh:
            fh.write(content)
        with pytest.raises(ValueError, match="no header"):
            csv_files.read_delimited(spark, f"{scratch}/{name}.csv")


def test_records_over_many_lines_and_blocks(spark, monkeypatch):
    # Made-up lines: quotes that span lines, reopen in a closing line, and one that never closes.
    files = {"a": ['h', '"x";"1', 'two', '3";"y', 'z"', 'plain', '"p', 'q"', 'end'], "b": ['h', 'one', '"open', 'rest', 'last'], "c": ['h']}
    lines = spark.createDataFrame([(f, "company", n, text, 0) for f, rows in files.items() for n, text in enumerate(rows, 1)],
                                  "file_id string, kind string, line_no long, text string, arrived_at int")
    want = {("a", 1, "h"), ("a", 2, '"x";"1\ntwo\n3";"y\nz"'), ("a", 6, "plain"), ("a", 7, '"p\nq"'), ("a", 9, "end"),
            ("b", 1, "h"), ("b", 2, "one"), ("b", 3, '"open\nrest\nlast'), ("c", 1, "h")}
    for size in (1 << 16, 2, 3):
        monkeypatch.setattr(export_lines, "BLOCK_LINES", size)
        got = [tuple(r) for r in export_lines.records(lines).select("file_id", "source_line", "text").collect()]
        assert len(got) == len(want) and set(got) == want
