"""Hash keys and fingerprints against known MD5 vectors."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultweave.functions.hashing import canonical_text, hashdiff, hub_key, link_key


def _hex(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(F.lower(F.hex(expr))).collect()]


def test_hub_key_vectors(spark):
    got = _hex(spark, hub_key(F.col("k")), "k long", [(0,), (1,), (2,), (10000000001,), (None,)])
    assert got == [
        "cfcd208495d565ef66e7dff9f98764da",
        "c4ca4238a0b923820dcc509a6f75849b",
        "c81e728d9d4c2f636f067f89cc14862c",
        "42bf6175cfa9cd1486653179569cb10c",
        None,
    ]


def test_link_key_uses_upper_case_parent_hex_in_order(spark):
    df = spark.createDataFrame([(1, 1, 1, 2)], "o long, p long, s long, line int")
    df = df.select(
        hub_key(F.col("o")).alias("ho"), hub_key(F.col("p")).alias("hp"),
        hub_key(F.col("s")).alias("hs"), "line",
    ).withColumn("ps", link_key([F.col("hp"), F.col("hs")]))
    row = df.select(
        F.lower(F.hex("ps")).alias("ps"),
        F.lower(F.hex(link_key([F.col("ho"), F.col("ps")], [F.col("line")]))).alias("li"),
    ).first()
    assert row.ps == "dab0cf4fa2598ee045cc633913d47b0b"
    assert row.li == "e443566942a6982d476c3af00dc9f9ad"


def test_link_key_parent_order_matters(spark):
    df = spark.createDataFrame([(1, 2)], "p long, s long").select(
        hub_key(F.col("p")).alias("hp"), hub_key(F.col("s")).alias("hs")
    )
    row = df.select(
        F.lower(F.hex(link_key([F.col("hp"), F.col("hs")]))).alias("ps"),
        F.lower(F.hex(link_key([F.col("hs"), F.col("hp")]))).alias("sp"),
    ).first()
    assert row.ps == "85276d5da01547974674735418866af6"
    assert row.sp != row.ps


def test_link_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(1, None)], "a long, b long")
    got = df.select(link_key([hub_key(F.col("a")), hub_key(F.col("b"))])).first()[0]
    assert got is None


def test_hashdiff_text_rules(spark):
    types = {"d": T.DoubleType(), "s": T.StringType(), "t": T.StringType()}
    schema = "d double, s string, t string"
    assert _hex(spark, hashdiff(["d"], types), schema, [(-12.5, None, None)]) == [
        "d434be55692199a1e7ca0a89d0042d6d"
    ]
    assert _hex(spark, hashdiff(["d"], types), schema, [(2547.4, None, None)]) == [
        "798882b58bd9ae43ada8ea745e11dad0"
    ]
    assert _hex(spark, hashdiff(["d"], types), schema, [(None, None, None)]) == [
        "d41d8cd98f00b204e9800998ecf8427e"
    ]


def test_hashdiff_null_and_empty_alike_but_positions_kept(spark):
    types = {"s": T.StringType(), "t": T.StringType()}
    rows = [("a", None), ("a", ""), (None, "a"), ("a|", "b"), ("a", "|b")]
    got = _hex(spark, hashdiff(["s", "t"], types), "s string, t string", rows)
    assert got[0] == got[1]
    assert got[0] != got[2]
    # A separator inside a value is not escaped.
    assert got[3] == got[4]


def test_canonical_text_forms(spark):
    df = spark.createDataFrame(
        [(1.0e7 + 0.1, 7, "x ")], "d double, i int, s string"
    ).withColumn("day", F.to_date(F.lit("2026-01-02")))
    row = df.select(
        canonical_text(F.col("d"), T.DoubleType()),
        canonical_text(F.col("i"), T.IntegerType()),
        canonical_text(F.col("s"), T.StringType()),
        canonical_text(F.col("day"), T.DateType()),
    ).first()
    assert tuple(row) == ("10000000.10", "7", "x ", "2026-01-02")


def test_region_fingerprint_vector(spark):
    types = {"r_name": T.StringType(), "r_comment": T.StringType()}
    got = _hex(spark, hashdiff(["r_name", "r_comment"], types), "r_name string, r_comment string",
               [("NORTHERN REACH", None)])
    assert got == ["7ca5035ad10bbf5d4bbb57fdda0d1406"]
