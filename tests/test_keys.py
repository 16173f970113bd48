"""Wire keys, their inverse, stable uids and the 8-byte count encoding."""

import re

from pyspark.sql import functions as F

from fleetscope.functions.keys import compose_key, long_to_be_bytes, split_wire_key, stable_uuid


def test_wire_keys_split_at_the_last_underscore(spark):
    given = [("edge_node_1_c",), ("h",), ("h_",), ("_c",), ("h_null",), (None,)]
    host, container = split_wire_key(F.col("k"))
    got = [tuple(r) for r in spark.createDataFrame(given, "k string").select(host, container).collect()]
    assert got == [("edge_node_1", "c"), ("h", None), ("h", ""), ("", "c"), ("h", "null"), (None, None)]


def test_stable_uuid_format_and_determinism(spark):
    df = spark.createDataFrame([(1, 2), (1, 3), (1, 2)], "a int, b int")
    got = [r[0] for r in df.select(stable_uuid(F.col("a"), F.col("b"))).collect()]
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", u) for u in got)
    assert got[0] == got[2] and got[0] != got[1]


def test_count_bytes_big_endian(spark):
    df = spark.createDataFrame([(258,), (0,), (-1,), (2**40,)], "n long")
    got = [bytes(r[0]).hex() for r in df.select(long_to_be_bytes(F.col("n"))).collect()]
    assert got == ["0000000000000102", "0000000000000000", "ffffffffffffffff", "0000010000000000"]
