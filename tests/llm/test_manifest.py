"""The Merkle manifest against a tree built level by level in plain Python. All texts are made up for these tests."""

import hashlib

import numpy as np
import pytest

from fleetscope.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, found string, total int"


def plain_digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, text):
    values = (row[0], row[1], row[2], row[3], text)
    return plain_digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root, and for each leaf the siblings on each level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            begin = i - i % 16
            ways[k].append(("".join(nodes[begin:i]), "".join(nodes[i + 1 : begin + 16])))
            at[k] = i // 16
        nodes = [plain_digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], ways


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_every_node_has_a_place_of_its_own(levels):
    places = [manifest.place(depth, np.arange(16**depth), levels) for depth in range(levels)]
    assert sorted(np.concatenate(places)) == list(range(manifest.size(levels)))


def test_subtrees_of_half_the_levels_lie_together():
    for subtree in range(256):
        below = np.arange(16 * subtree, 16 * subtree + 16)
        assert manifest.place(3, below, 4).tolist() == [17 + 17 * subtree + 1 + i for i in range(16)]
        assert manifest.place(2, np.array([subtree]), 4)[0] == 17 + 17 * subtree


def test_proofs_are_those_of_plain_trees(spark):
    rows = [(i, f"s{i % 3}", "en", i, f"Text {i} É") for i in range(300)]
    rows += [(i, "lone" if i == 900 else None, None, None, None) for i in range(900, 920)]
    rows += [(1000, "", "en", 0, ""), (1000, "", "en", 0, ""), (1001, "é", "en", 3, "x" * 50_000)]
    full = [(*row, "extra", row[4].lower() if row[4] and row[0] % 5 == 0 else row[4], 7) for row in rows]
    docs = spark.createDataFrame(full, SCHEMA).repartition(4)
    got = manifest.proofs(docs, copies={"text": "found"}).collect()

    by_source = {}
    for row in sorted(full, key=lambda r: (r[0], leaf_of(r, r[4]))):
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf_of(r, r[4]) for r in by_source[s]]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    want = []
    for source, top in zip(order, tops, strict=True):
        for row, way in zip(by_source[source], trees[source][1], strict=True):
            folded = leaf_of(row, row[6])
            for left, right in way + top:
                folded = plain_digest(left + folded + right)
            proof = plain_digest("".join(left + right for left, right in way + top))
            want.append((row[0], leaf_of(row, row[4]), trees[source][0], root, proof, folded, folded == root))
    assert sorted(map(tuple, got)) == sorted(want)
    assert 0 < sum(not row.verified for row in got) < len(got)


def test_a_tree_of_more_rows_than_a_block_holds(spark):
    n = manifest.BLOCK + 17
    docs = spark.range(n).selectExpr("id AS doc_id", "'s' AS source", "'en' AS lang", "id AS n_chars", "concat('t', id) AS text")
    root, ways = plain_tree([leaf_of((i, "s", "en", i), f"t{i}") for i in range(n)])
    got = manifest.proofs(docs).collect()
    assert len(got) == n and all(row.verified and row.subroot == row.root == root for row in got)
    proofs = {row.doc_id: row.proof_sha256 for row in got}
    assert all(proofs[i] == plain_digest("".join(a + b for a, b in ways[i])) for i in (0, 15, 16, 4095, 4096, n - 1))


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.proofs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_text_ids_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "s", "a"), ("k", "s", "b"), (None, "s", "a")], "name string, site string, body string")
    got = manifest.proofs(docs, "name", columns=("name", "site", "body"), tree_column="site").collect()
    assert len(got) == 3 and all(row.verified for row in got)
