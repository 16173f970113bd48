"""Properties that must hold on any input: row totals, count totals, changelog ends, uids."""

import json

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetscope.functions import json as J
from fleetscope.operators.snapshots import snapshot_status
from fleetscope.plans import containers, images
from fleetscope.sources.topics import dedupe_records, read_topic

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_split_rows_equal_object_elements(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    recs = dedupe_records(read_topic(spark, f"{source}/container_snapshots.parquet"))
    objects = snapshot_status(recs).agg(F.sum("objects")).first()[0]
    assert containers.container_details(spark, source).count() == objects


@pytest.mark.parametrize("scale", SCALES)
def test_counts_sum_to_non_null_observations(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    total = containers.image_name_counts(spark, source).agg(F.sum("count")).first()[0]
    non_null = containers.container_details(spark, source).where("image IS NOT NULL").count()
    assert total == non_null
    ev = pd.read_parquet(f"{source}/image_events.parquet").drop_duplicates(["topic", "partition", "offset"])
    assert images.count_by_image(spark, source).agg(F.sum("count")).first()[0] == ev.value.notna().sum()


@pytest.mark.parametrize("scale", SCALES)
def test_changelog_ends_at_the_count(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    log = images.image_count_changelog(spark, source)
    last = {r.image: r.m for r in log.groupBy("image").agg(F.max("count").alias("m")).collect()}
    counts = {r.image: r["count"] for r in images.count_by_image(spark, source).collect()}
    assert last == counts
    assert log.count() == sum(counts.values())


@pytest.mark.parametrize("scale", SCALES)
def test_uids_unique_and_stable(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    first = containers.container_mounts(spark, source).select("partition", "offset", "pos", "mount_pos", "uid")
    again = containers.container_mounts(spark, source).select("partition", "offset", "pos", "mount_pos", "uid")
    assert first.select("uid").distinct().count() == first.count()
    assert first.exceptAll(again).count() == 0


# ------------------------------------------------------------------ JSON type rules against plain Python

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**12), max_value=10**12),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8),
)
values = st.recursive(scalars, lambda c: st.one_of(st.lists(c, max_size=3), st.dictionaries(st.text(max_size=3), c, max_size=3)), max_leaves=6)
docs = st.dictionaries(st.sampled_from(["id", "image", "created", "rw", "x"]), values, max_size=5)


def py_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return None


def py_double(v):
    return float(v) if isinstance(v, int) and not isinstance(v, bool) else None


def py_bool(v):
    return v if isinstance(v, bool) else None


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(docs, min_size=1, max_size=10))
def test_type_rules_match_python(spark, batch):
    texts = [json.dumps(d) for d in batch]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string").select(
        "i", J.parse_value("v").alias("e")
    )
    got = df.select(
        "i",
        *[J.text_of("e", f).alias(f"t_{f}") for f in ["id", "image", "x"]],
        J.string_of("e", "image").alias("s_image"),
        J.double_of("e", "created").alias("d_created"),
        J.bool_of("e", "rw").alias("b_rw"),
    ).orderBy("i").collect()
    for d, r in zip(batch, got):
        for f in ["id", "image", "x"]:
            assert r[f"t_{f}"] == py_text(d.get(f)), (d, f)
        assert r.s_image == (d.get("image") if isinstance(d.get("image"), str) else None)
        assert r.d_created == py_double(d.get("created"))
        assert r.b_rw == py_bool(d.get("rw"))


def test_previous_in_order_equals_lag(spark):
    import random

    from pyspark.sql import Window

    from fleetscope.operators.counting import previous_in_order

    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # Key "hot" holds most rows; values include NULLs; keys span many lots.
        key = "hot" if rnd.random() < 0.7 else f"k{rnd.randrange(20)}"
        rows.append((key, rnd.randrange(0, 50_000), i, rnd.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "k string, t long, seq int, v string")
    got = previous_in_order(df, "k", ["t", "seq"], "v", "prev", lot=97)
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("t", "seq")))
    cols = ["k", "t", "seq", "v", "prev"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(
        map(tuple, want.select(*cols).collect()), key=str
    )
