"""Column profiles, broken constraints, suffix words and registry changes, against brute force.

Rows come from the given tables and from small made-up ones; all numbers and names in the latter are invented.
"""

import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from matchbook.operators import merging, profiling
from matchbook.plans import jobs
from matchbook.schemas import STAGING_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in STAGING_COLUMNS)


def row(**values):
    return tuple(values.get(c, "") for c in STAGING_COLUMNS)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return [r.asDict() for r in jobs.staging(spark, folder).collect()]


def most(counts):
    return min(counts, key=lambda v: (-counts[v], v.encode()), default=None)


def test_profile_equals_brute_force(spark, folder, rows):
    def shape(value):
        return "".join("9" if c in "0123456789" else "A" if unicodedata.category(c)[0] == "L" else c for c in value)

    got = {r.column_name: tuple(r)[1:] for r in jobs.profile_staging_columns(spark, folder).collect()}
    assert list(sorted(got)) == sorted(STAGING_COLUMNS)
    for c in STAGING_COLUMNS:
        cells = [r[c] for r in rows]
        values = Counter(v for v in cells if v is not None and v.strip(" "))
        formats = Counter(shape(v) for v in values.elements())
        top, form = most(values), most(formats)
        assert got[c] == (cells.count(None), sum(v is not None and not v.strip(" ") for v in cells),
                          len(values), top, values[top], len(formats), form, formats[form]), c


def test_profile_of_nothing(spark):
    empty = profiling.profile_columns(spark.createDataFrame([], "a string, b string"), ["a", "b"]).collect()
    assert sorted(map(tuple, empty)) == [(c, 0, 0, 0, None, 0, 0, None, 0) for c in "ab"]


def broken_rules(rows, roots):
    def digit(number, weights):
        rest = sum(int(d) * w for d, w in zip(number, weights)) % 11
        return "0" if rest < 2 else str(11 - rest)

    keys = Counter((r["cnpj_basico"], r["cnpj_ordem"]) for r in rows if None not in (r["cnpj_basico"], r["cnpj_ordem"]))
    states = defaultdict(Counter)
    for r in rows:
        if r["uf"] is not None:
            states[r["municipio"]][r["uf"]] += 1
    for r in rows:
        root, number, end = (r[c] for c in ("cnpj_basico", "cnpj_ordem", "cnpj_dv"))
        shaped = all(v is not None and re.fullmatch(f"[0-9]{{{n}}}", v) for v, n in ((root, 8), (number, 4), (end, 2)))
        first = shaped and digit(root + number, (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2))
        right = shaped and end == first + digit(root + number + first, (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2))
        broken = [name for name, is_broken in (
            ("check_digits", not right), ("repeated_key", keys[root, number] > 1), ("unknown_company", root not in roots),
            ("wrong_state", r["municipio"] and (r["uf"] is None or r["uf"] != most(states[r["municipio"]])))) if is_broken]
        if broken:
            yield (root, number, end, r["uf"], r["municipio"], tuple(broken))


def test_constraints_equal_brute_force(spark, folder, rows):
    roots = {r.cnpj_basico for r in jobs.companies(spark, folder).select("cnpj_basico").collect()}
    got = Counter((*r[:5], tuple(r.broken)) for r in jobs.check_staging_constraints(spark, folder).collect())
    assert got == Counter(broken_rules(rows, roots)) and got


def test_constraints_on_odd_rows(spark):
    made = [row(cnpj_basico=a, cnpj_ordem=b, cnpj_dv=c, uf=uf, municipio=m) for a, b, c, uf, m in [
        ("11222333", "0001", "81", "SP", "1"), ("11222333", "0001", "80", "RJ", "1"), ("11222333", None, "81", None, "1"),
        ("11222333", None, "81", None, ""), ("1122233", "0001", "81", None, None), ("١١٢٢٢٣٣٣", "0001", "81", "RJ", "2"),
        ("", "", "", None, "3"), ("", "", "", None, "3"), (None, "0001", "81", "SP", None)]]
    staging = spark.createDataFrame(made, SCHEMA)
    companies = spark.createDataFrame([("11222333",)], "cnpj_basico string")
    got = profiling.broken_constraints(staging, profiling.repeated_keys(staging), profiling.unknown_roots(staging, companies),
                                       profiling.usual_states(staging)).collect()
    wanted = broken_rules([dict(zip(STAGING_COLUMNS, r)) for r in made], {"11222333"})
    assert Counter((*r[:5], tuple(r.broken)) for r in got) == Counter(wanted)
    assert ("11222333", "0001", "81") in {r[:3] for r in got if r.broken == ["repeated_key", "wrong_state"]}


def suffixes(pairs):
    names = defaultdict(set)
    for root, name in pairs:
        name = re.sub("[0-9]+$", "", (name or "").upper().strip(" ")).strip(" ")
        if name:
            names[root].add(name)
    both, ending = defaultdict(set), defaultdict(set)
    for root, own in names.items():
        for name in own:
            stem, space, word = name.rpartition(" ")
            if space:
                ending[word].add(root)
                if stem.rstrip(" ") in own:
                    both[word].add(root)
    return {w: (len(both[w]), len(ending[w])) for w in both}


def test_suffix_words_equal_brute_force(spark, folder, rows):
    got = {r.word: r for r in jobs.discover_name_suffixes(spark, folder).collect()}
    wanted = suffixes((r["cnpj_basico"], r["nome_fantasia"]) for r in rows if "\n" not in (r["nome_fantasia"] or ""))
    assert {w: (r.companies_both, r.companies) for w, r in got.items()} == wanted


def test_suffix_words_on_odd_rows(spark):
    made = [("1", "Sol Ltda"), ("1", "SOL 123"), ("1", " sol  ltda 9"), ("2", "MAR LTDA"), ("3", "MAR"), ("3", "MAR AZUL"), ("3", "MAR AZUL"),
            ("4", None), ("4", " 12 "), (None, "SOL"), (None, "SOL LTDA")]
    staging = spark.createDataFrame([row(cnpj_basico=a, nome_fantasia=n) if a else (None, *row(nome_fantasia=n)[1:]) for a, n in made], SCHEMA)
    got = {tuple(r) for r in profiling.suffix_words(profiling.company_names(staging)).collect()}
    assert got == {("LTDA", 1, 2, True), ("AZUL", 1, 1, False)}


def test_changes_equal_both_states(spark, folder):
    staging = jobs.staging(spark, folder)
    day = merging.registered_day("data_situacao_cadastral")

    def state(until):
        known = merging.current_establishments(staging.filter(day.isNull() | (day <= until))).collect()
        return {(r.cnpj_basico, r.cnpj_ordem): r.asDict() for r in known if r.cnpj_basico and r.cnpj_ordem}

    before, after = state("20241231"), state("20251231")
    wanted = {}
    for key, new in after.items():
        old = before.get(key)
        changed = [c for c in STAGING_COLUMNS if old and old[c] != new[c]]
        if old is None or changed:
            wanted[key] = ("changed" if old else "new", changed, [old[c] for c in changed], [new[c] for c in changed])
    got = jobs.registry_changes(spark, folder).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == wanted and len(got) == len(wanted) > 0


def test_changes_of_made_up_rows(spark):
    def at(number, day, **more):
        return row(cnpj_basico="1", cnpj_ordem=number, data_situacao_cadastral=day, **more)

    made = [at("1", "20240101", uf="SP"), at("1", "31/12/2025", uf=None), at("2", "20250101"), at("3", "20260101"),
            at("4", "0", uf="SP"), at("4", "20260101", uf="RJ"), at("", "20250101"), at("1", "20240101", uf="SP")]
    got = {r.cnpj_ordem: tuple(r)[2:] for r in merging.registry_changes(spark.createDataFrame(made, SCHEMA), "20241231", "20251231").collect()}
    assert got == {"1": ("changed", ["data_situacao_cadastral", "uf"], ["20240101", "SP"], ["31/12/2025", None]), "2": ("new", [], [], [])}
