from matchbook.functions.phonetics import double_metaphone, metaphone
from matchbook.operators.golden import add_phonetic_keys

# Names and their primary and alternate Double Metaphone keys.
KEYS = [
    ("SERVICOS", "SRFK", "SRFK"), ("SERVIÇOS", "SRFS", "SRFS"), ("SERVISSOS", "SRFS", "SRFS"),
    ("COMERCIO", "KMRS", "KMRX"), ("KOMERCIO", "KMRS", "KMRX"), ("COMÉRCIO", "KMRS", "KMRX"),
    ("COMERSSIO", "KMRS", "KMRS"), ("AUTO PECAS", "ATPK", "ATPK"), ("PECAS AUTO", "PKST", "PKST"),
    ("OFICINA MECANICA", "AFSN", "AFSN"), ("OFISINA MECANICA", "AFSN", "AFSN"), ("FARMACIA", "FRMS", "FRMX"),
    ("PHARMACIA", "FRMS", "FRMX"), ("ÓTICA CENTRAL", "TKSN", "TKSN"), ("J.B. TRANSPORTES", "JPTR", "APTR"),
    ("LAVA-JATO", "LFJT", "LFJT"), ("PADARIA SOL", "PTRS", "PTRS"),
]


def test_double_metaphone_known_keys():
    for name, primary, alternate in KEYS:
        assert double_metaphone(name) == (primary, alternate), name


def test_case_and_nothing_to_encode():
    assert double_metaphone("servicos") == double_metaphone("SERVICOS")
    assert double_metaphone("") == ("", "")
    assert double_metaphone("123 ***") == ("", "")
    assert double_metaphone("ÇÃÉ") == ("", "")
    assert metaphone("") == ""
    assert metaphone("1234") == ""
    assert len(metaphone("OFICINA MECANICA", 6)) <= 6
    assert metaphone("comercio") == metaphone("COMERCIO")


def test_keys_in_spark_keep_nulls(spark):
    df = spark.createDataFrame([("SERVICOS",), (None,), ("COMERCIO",)], "nome_fantasia string")
    got = add_phonetic_keys(df).collect()
    assert [(r[1], r[2]) for r in got] == [("SRFK", "SRFK"), (None, None), ("KMRS", "KMRX")]


def test_metaphone_codes_worked_out_by_hand():
    codes = {"Which": "WX", "WHISKY": "WSK", "WRITE": "RT", "THUMB": "0M", "LAMB SA": "LMS", "LAMBADA": "LMBT", "KNIFE": "NF", "XAVIER": "SFR"}
    assert {name: metaphone(name) for name in codes} == codes
