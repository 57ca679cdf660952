"""The manifest against a plain recursive tree, and what changed rows do to it."""

import hashlib
import random

from pyspark.sql import functions as F

from adpulse.llm.merkle import COLUMNS, build_manifest, leaf_digest, verification_report

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    values = dict(zip(("doc_id", "text", "lang", "source", "n_chars"), row))
    return sha("".join("-" if values[c] is None else f"{len(str(values[c]).encode())}:{values[c]}" for c in COLUMNS))


def climb(nodes):
    """The root of a list of nodes, and each one's siblings from the bottom up."""
    at, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, i in enumerate(at):
            siblings[k] += nodes[i ^ 1 : (i ^ 1) + 1]
        nodes, at = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], siblings


def plain(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs]
    trees = [climb([leaf(r) for r in group]) for group in groups]
    root, above = climb([t[0] for t in trees])
    return {r[0]: (leaf(r), tree[0], root, sha("".join(own + up))) for group, tree, up in zip(groups, trees, above) for r, own in zip(group, tree[1])}


def test_equals_a_plain_tree(spark):
    rng = random.Random(3)
    ids = [*range(-70, 1300), -(2**63), 2**63 - 1, 2**40, *(rng.randrange(2**62) for _ in range(50))]
    langs = ["en"] * 9 + ["é", "", None, "zz", "d,e"]
    rows = [(i, rng.choice([None, "", "x" * 99, f"é {i}"]), rng.choice(langs), rng.choice([None, "web"]), rng.choice([None, i % 7])) for i in set(ids)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    changed = leaf_digest({c: F.col(c) for c in COLUMNS} | {"n_chars": F.col("n_chars") + 1})
    got = {r.doc_id: r for r in verification_report(build_manifest(docs, changed)).collect()}
    want = plain(rows)
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in got.items()} == want
    assert all(got[r[0]].verified == (r[4] is None) and (got[r[0]].folded_root == got[r[0]].root) == (r[4] is None) for r in rows)


def test_small_and_odd_tables(spark):
    assert verification_report(build_manifest(spark.createDataFrame([], SCHEMA))).collect() == []
    one = verification_report(build_manifest(spark.createDataFrame([(5, "a", None, None, 1, "")], SCHEMA))).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.verified and one.proof_sha256 == sha("")
    # Repeated rows count once, other rows of the same key fail, and rows without a key have no place.
    odd = [(1, "a", "en", None, 1, "")] * 3 + [(1, "b", "en", None, 1, ""), (None, "c", "en", None, 1, ""), (2, "d", "en", None, 1, "")]
    got = verification_report(build_manifest(spark.createDataFrame(odd, SCHEMA))).collect()
    assert sorted((str(r.doc_id), r.verified) for r in got) == [("1", False), ("1", True), ("2", True), ("None", False)]
