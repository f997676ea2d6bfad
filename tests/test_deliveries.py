"""Delivered files against a plain comparison of whole files, and noisy names against brute force."""

import datetime as dt
import random
from matchbook.functions.similarity import trigram_similarity
from matchbook.functions.text import standardize
from matchbook.sources import deliveries


def test_statuses_equal_a_plain_comparison(spark, monkeypatch):
    draw = random.Random(9)
    header, day = b'"CNPJ_BASICO";"NOME"', dt.datetime(2026, 1, 1)
    bodies = [[f'"{draw.randint(0, 3)}";"X"'.encode() for _ in range(n)] for n in (30, 30, 12)]
    # Made-up files: (name, kind, day of arrival, lines).
    files = [("a", "company", 0, [header, *bodies[0]]), ("b", "company", 1, [header, *bodies[1]]),
             ("c", "company", 2, [b"cnpj;other", *bodies[0][:11]]), ("d", "establishment", 3, [header, *bodies[0][:11]]),
             ("e", "company", 2, [header, *bodies[0][:11]]), ("f", "company", 4, [header, *bodies[0][:11]]),
             ("g", "company", 5, [header, *bodies[0], b"more"]), ("h", "company", 6, [header, *bodies[0][1:11]]),
             ("i", "company", 7, [b""]), ("j", "company", 8, [b"\r", b"\r"]), ("k", "company", 9, [b'"1";"2"', *bodies[0]]),
             ("l", "company", 10, [header]), ("m", "company", 11, ["Razão;Cnpj Básico\r".encode("latin-1"), *bodies[2]]),
             ("n", "company", 12, [header, *bodies[0]])]
    rows = [(name, k, bytearray(raw), kind, day + dt.timedelta(days=at)) for name, kind, at, lines in files for k, raw in enumerate(lines, 1)]
    wanted = {}
    for name, kind, at, lines in files:
        before = [(a, n) for n, k, a, own in files if k == kind and a < at and len(lines) > 1 and own[1:len(lines)] == lines[1:]]
        status = ("empty" if not b"".join(lines).strip() else "no_header" if name == "k" else "resent" if before else "accepted")
        wanted[name] = (kind, status, min(before)[1] if status == "resent" else None)
    assert {s for _, s, _ in wanted.values()} == {"empty", "no_header", "resent", "accepted"}
    monkeypatch.setattr(deliveries, "BLOCK_LINES", 7)
    lines = spark.createDataFrame(rows + rows[:5], "file_id string, line_no long, raw binary, kind string, arrived_at timestamp")
    got = deliveries.check_deliveries(lines.repartition(3)).collect()
    assert {r.file_id: (r.kind, r.status, r.resent_of) for r in got} == wanted and len(got) == len(files)
