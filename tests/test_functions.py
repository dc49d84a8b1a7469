from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions.hashing import content_hash, stable_uuid
from ledgerloom.functions.names import client_token, is_uuid
from ledgerloom.functions.numbers import parse_int32, scale_amount
from ledgerloom.functions.text import java_strip, latin1


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_java_strip_keeps_no_break_space_and_next_line(spark):
    assert one(spark, java_strip, "\t\x1c AB C \r\n") == "AB C"
    assert one(spark, java_strip, "\xa0AB\xa0") == "\xa0AB\xa0"
    assert one(spark, java_strip, "\x85AB") == "\x85AB"
    assert one(spark, java_strip, "   ") == ""
    once = one(spark, java_strip, " \tx\t ")
    assert one(spark, java_strip, once) == once


def test_latin1_decoding_is_byte_transparent(spark):
    raw = bytes(range(256))
    text = one(spark, latin1, raw, "v binary")
    assert text == raw.decode("latin-1")
    assert len(text) == 256


def test_parse_int32(spark):
    cases = {
        "00000000000030": 30, "+30": 30, "-7": -7, "2147483647": 2147483647,
        "-2147483648": -2147483648, "2147483648": None, "1e3": None, "3 0": None,
        "": None, "+": None, "30\n": None, "٣": None,
    }
    for text, expected in cases.items():
        assert one(spark, parse_int32, text) == expected, text


def test_scale_amount(spark):
    assert one(spark, scale_amount, "000000000012345") == Decimal("123.45")
    assert one(spark, scale_amount, "999999999999999") == Decimal("9999999999999.99")
    for bad in ["00000000001234", "0000000000123-5", "000000000001e34", "+00000000012345",
                "00000000012.345", " 00000000012345", "000000000012345\n"]:
        assert one(spark, scale_amount, bad) is None, bad
    three = spark.createDataFrame([("000000000012345",), ("000000000012344",)], "v string").select(
        scale_amount(F.col("v"), 3).alias("r")).collect()
    assert [r["r"] for r in three] == [Decimal("12.35"), Decimal("12.34")]


def test_client_token_grammar(spark):
    cases = {
        "CLNT001_MSG123.txt": "CLNT001", "ab_1.txt": "ab", "CLNT001_MSG123.TXT": None,
        "CL-NT_M.txt": None, " CLNT_M.txt": None, "CLNT_M.txt.gz": None, "CLNT_M.txt\n": None,
        "CLNT.txt": None, None: None,
    }
    for name, expected in cases.items():
        assert one(spark, client_token, name) == expected, name


def test_uuid_check(spark):
    assert one(spark, is_uuid, "c3bde9ae-7fde-40ac-8687-000020000000") is True
    for bad in ["C3BDE9AE-7FDE-40AC-8687-000020000000", "{c3bde9ae-7fde-40ac-8687-000020000000}",
                "c3bde9ae7fde40ac8687000020000000", "c3bde9ae-7fde-40ac-8687-00002000000",
                "c3bde9ae_7fde-40ac-8687-000020000000", "c3bde9ae-7fde-40ac-8687-000020000000\n"]:
        assert one(spark, is_uuid, bad) is False, bad


def test_content_hash_vectors(spark):
    df = spark.createDataFrame(
        [("111", "222", "333", "000000000012345", "ZAR", "C1"),
         ("111", "222", "", "000000000012345", "ZAR", "Cé")],
        "c string, d string, b string, a string, cur string, k string",
    )
    got = [r[0] for r in df.select(content_hash(*[F.col(c) for c in df.columns])).collect()]
    assert got == [
        "fe4697a7eacb46ace3fd5d64b9a3a1e73464ffe9f704a15543c77da6a08bc888",
        "3b27b537b297fbefcb82b4cd2ee0ae8549c2716d5d3cd313e276626eeedcd25f",
    ]


def test_stable_uuid_is_deterministic_and_uuid_shaped(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 1)], "k string, s int")
    ids = [r[0] for r in df.select(stable_uuid("tx", F.col("k"), F.col("s"))).collect()]
    assert ids[0] == ids[2] and ids[0] != ids[1]
    check = spark.createDataFrame([(i,) for i in ids], "v string")
    assert all(r[0] for r in check.select(is_uuid(F.col("v"))).collect())
