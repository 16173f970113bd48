"""Middles put last, against regular expressions, and put back. All texts are made up for these tests."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from fleetscope.llm import fill_middle

UNIT = "[A-Za-z]+|[^A-Za-z]"


def odd_texts():
    draw = random.Random(4)
    signs = ["a", "Z", "z", "@", "[", "`", "{", "é", "한", "👩", "\0", " ", "\n", "<", "P", ">", "\x7f", "ÿ"]
    texts = ["".join(draw.choice(signs) for _ in range(draw.randint(1, 60))) for _ in range(400)]
    return [None, "", "a", "é", "word", "a <P> mark", "<M>", "12345678", "abcdefgh" * 9, "wörter und mehr " * 9000, *texts]


def test_units_end_where_the_pattern_says():
    for text in odd_texts():
        data, units = (text or "").encode(), re.findall(UNIT, text or "")
        ends = fill_middle.unit_ends(data)
        counted = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
        assert counted[-1] == len(units)
        for k in {0, len(units) // 3, len(units)}:
            assert fill_middle.after_unit(ends, counted, k) == len("".join(units[:k]).encode())


def test_texts_are_rearranged_and_come_back(spark):
    texts = odd_texts()
    rows = [(i, text, "kept", "old") for i, text in enumerate(texts)] + [(None, "no id at all", "kept", "old"), (3, "é", "kept", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, output string").repartition(3)
    changed = fill_middle.fill_in_middle(docs)
    assert set(docs.columns) < set(changed.columns)
    forms = set()
    for row in changed.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect():
        text, units = row.text or "", re.findall(UNIT, row.text or "")
        name = "" if row.doc_id is None else row.doc_id
        draws = [int(part, 16) for part in re.findall("." * 8, hashlib.sha256(f"1:{name}".encode()).hexdigest())[:4]]
        begin, end = sorted(h % (len(units) + 1) for h in draws[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:begin], units[begin:end], units[end:]))
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif draws[3] % 100 < 20:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == (len(units), *want)
        assert row.back == text and row.lang == "kept"
        forms.add(row.form)
    assert forms == {"plain", "spm", "psm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0
