"""Numbering the rows of a key where one key and one moment hold nearly everything."""

from fleetscope.operators.counting import count_changelog, in_ranges, numbered


def one_moment(spark, n=20_000):
    """Records of a single minute, nine tenths of them of one image."""
    rows = spark.range(n).selectExpr("IF(id % 10 = 0, concat('i', id % 7), 'hot') AS image", "TIMESTAMP '2026-03-02 00:00:01' AS t", "id AS offset")
    return rows.repartition(5, "offset")


def test_totals_of_a_single_moment(spark):
    got = count_changelog(one_moment(spark), "image", ["t", "offset"]).collect()
    counts = {}
    for row in sorted(got, key=lambda r: r.offset):
        counts[row.image] = counts.get(row.image, 0) + 1
        assert row["count"] == counts[row.image]
    assert len(got) == 20_000 and counts["hot"] == 18_000


def test_a_single_moment_is_dealt_evenly(spark):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        sizes = [row["count"] for row in in_ranges(one_moment(spark), ["image", "t", "offset"]).groupBy("_range").count().collect()]
    finally:
        spark.conf.set(merging, before)
    assert len(sizes) == 8 and max(sizes) < 2 * 20_000 / 8


def test_numbers_and_sizes_of_keys(spark):
    rows = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2), ("a", 2)], "k string, t int")
    assert sorted(map(tuple, numbered(rows, ["k"], ["t"]).select("k", "t", "n", "n_last").collect())) == [
        ("a", 1, 1, 3),
        ("a", 2, 2, 3),
        ("a", 3, 3, 3),
        ("b", 2, 1, 1),
    ]
    assert numbered(rows.limit(0), ["k"], ["t"]).count() == 0
