import hashlib
import hmac

from pyspark.sql import functions as F

from orderflow.functions import json as J
from orderflow.functions.signing import hmac_sha256_hex
from orderflow.functions.text import odoo_ref_id, py_int


def test_hmac_matches_python_for_short_long_and_non_ascii(spark):
    # Made-up keys and bodies for the test, including a key longer than the hash block.
    bodies = [b"{}", '{"x":"é中"}'.encode(), b"a" * 5000]
    for key in (b"k", b"whsec-paris-5c1e7a93d2", b"x" * 100):
        df = spark.createDataFrame([(b,) for b in bodies], "b binary")
        got = [r[0] for r in df.select(hmac_sha256_hex(key, F.col("b"))).collect()]
        assert got == [hmac.new(key, b, hashlib.sha256).hexdigest() for b in bodies]


def test_parse_object_is_strict(spark):
    # Deliberately malformed JSON texts, made up for the test.
    cases = {
        '{"a":1}': True,
        '  {"a": {"b": [1, {"c": 2}]}}  ': True,
        '{"a":1,"a":2}': False,
        '{"a":1} x': False,
        '{"a":1}{"b":2}': False,
        '{"a":1},{"b":2}': False,
        '{"a":[1]}]': False,
        "[1, 2]": False,
        '{"a": "x}{"}': True,
        '{"a": "unterminated': False,
        "null": False,
        "": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ok for r in df.select("t", J.parse_object(F.col("t")).isNotNull().alias("ok")).collect()}
    assert got == cases


def test_invalid_utf8_is_not_an_object(spark):
    # A made-up body with a byte that is not valid UTF-8.
    df = spark.createDataFrame([(b'{"a":"\xff"}',), (b'{"a":"\xc3\xa9"}',)], "b binary")
    got = [r[0] for r in df.select(J.parse_utf8_object(F.col("b")).isNotNull()).collect()]
    assert got == [False, True]


def test_truthiness_and_text_follow_python(spark):
    doc = '{"z":0,"s0":"0","e":"","l":[],"o":{},"n":null,"f":false,"t":true,"i":42,"d":1.5,"big":12345678901234567890}'
    df = spark.createDataFrame([(doc,)], "t string").select(F.try_parse_json("t").alias("v"))
    names = ["z", "s0", "e", "l", "o", "n", "f", "t", "i", "d", "big", "missing"]
    row = df.select(
        *[J.is_truthy(J.field(F.col("v"), n)).alias("b_" + n) for n in names],
        *[J.py_text(J.field(F.col("v"), n)).alias("s_" + n) for n in names],
    ).first()
    truth = {n: row["b_" + n] for n in names}
    assert truth == {
        "z": False, "s0": True, "e": False, "l": False, "o": False, "n": False,
        "f": False, "t": True, "i": True, "d": True, "big": True, "missing": False,
    }
    assert row["s_i"] == "42" and row["s_s0"] == "0" and row["s_t"] == "True"
    assert row["s_big"] == "12345678901234567890"
    assert row["s_n"] is None and row["s_missing"] is None


def test_python_integer_parsing(spark):
    cases = ["42", " 42 ", "+7", "-3", "4_2", "4__2", "_4", "٣٤", "abc", "", "1.0", "99999999999999999999"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(py_int(F.col("t"))).collect()]
    assert got == [42, 42, 7, -3, 42, None, None, 34, None, None, None, None]
    refs = spark.createDataFrame([("odoo-42",), ("odoo-x",), ("ODOO-1",), ("odoo- 7",)], "r string")
    assert [r[0] for r in refs.select(odoo_ref_id(F.col("r"))).collect()] == [42, None, None, 7]


def test_ascii_escape_matches_python_json(spark):
    import json

    # Made-up texts: astral-plane emoji (surrogate pairs), accented and CJK text, a line separator.
    texts = ['{"a":"\U0001F600x"}', '{"a":"é中"}', '{"a":"plain"}', '{"a":" "}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(J.ascii_escape(F.col("t"))).collect()]
    assert got == [json.dumps(json.loads(t), separators=(",", ":")) for t in texts]
