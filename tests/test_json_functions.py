"""JSON field helpers apply exact type rules."""

from pyspark.sql import functions as F

from fleetscope.functions import json as J


def _row(spark, text, exprs):
    df = spark.createDataFrame([(text,)], "v string").select(J.parse_value("v").alias("v"))
    return df.select(*[e.alias(str(i)) for i, e in enumerate(exprs)]).first()


def test_text_string_double_bool_rules(spark):
    doc = '{"s":"a b","n":80,"d":80.0,"t":true,"f":"false","o":{"x":1},"a":[1],"z":null,"big":1.50}'
    r = _row(
        spark,
        doc,
        [
            J.text_of("v", "s"), J.text_of("v", "n"), J.text_of("v", "t"), J.text_of("v", "o"),
            J.text_of("v", "z"), J.text_of("v", "missing"), J.text_of("v", "big"),
            J.string_of("v", "n"), J.string_of("v", "s"),
            J.double_of("v", "n"), J.double_of("v", "d"), J.double_of("v", "f"), J.double_of("v", "s"),
            J.bool_of("v", "t"), J.bool_of("v", "f"),
        ],
    )
    assert list(r) == ["a b", "80", "true", None, None, None, "1.5", None, "a b", 80.0, 80.0, None, None, True, None]


def test_object_and_array_checks(spark):
    r = _row(
        spark,
        '{"o":{"k.d":"v"},"a":[1,"x",null],"s":"{}"}',
        [
            J.is_object(J.field("v", "o")), J.is_object(J.field("v", "s")), J.is_object(J.field("v", "a")),
            F.size(J.as_array(J.field("v", "a"))), J.as_array(J.field("v", "o")).isNull(),
            F.map_keys(J.as_object(J.field("v", "o"))), J.object_size(J.field("v", "a")),
        ],
    )
    assert list(r) == [True, False, False, 3, True, ["k.d"], None]


def test_parse_array_rejects_non_arrays(spark):
    # Made-up values, several deliberately broken.
    vals = ["[]", "[1]", '{"a":1}', "null", "", "5", '[{"a":1},', None, '"[1]"']
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(J.parse_array("v").isNotNull()).collect()]
    assert got == [True, True, False, False, False, False, False, False, False]


def test_with_field_replaces_and_omits(spark):
    df = spark.createDataFrame([('{"a":1,"macaddress":"old"}', "h1"), ('{"a":1,"macaddress":"old"}', None)], "v string, k string")
    got = [r[0] for r in df.select(J.with_field(J.parse_value("v"), "macaddress", F.col("k"))).collect()]
    assert got == ['{"a":1,"macaddress":"h1"}', '{"a":1}']


def test_only_whole_valid_values_are_parsed(spark):
    # Deliberately broken texts beside sound ones.
    broken = ['[{"id":"a"}] x', "[1][2]", "[1],[2]", "['a']", "[NaN]", "", "[1]] x", "tru"]
    sound = ["[]", ' [1] ', '[{"x":1,"x":2}]']
    df = spark.createDataFrame([(t,) for t in broken + sound], "v string")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    for parse in (J.parse_array, J.parse_value):
        got = [r[0] for r in df.select(parse("v").isNotNull()).collect()]
        assert got == [False] * len(broken) + [True] * len(sound)
