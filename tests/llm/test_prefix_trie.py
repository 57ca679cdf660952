"""The trie against one built with plain dictionaries, also where it is cut into many components."""

import hashlib
import random

from adpulse.llm import prefix_trie
from adpulse.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain(rows, others=()):
    talks = {c: [] for c in others}
    for conv, turn, role, text in rows:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = {}, {}
    for conv, turns in talks.items():
        turns = tuple(t[2:] for t in sorted(turns))
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
        ends.setdefault(turns, []).append(conv)
    out = {}
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in under if not any(m[: len(n)] == n and len(m) == len(n) + 1 for m in under)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in under)
        out[min(convs), len(node)] = (parent, len(convs), children, len(leaves), saved, digest)
    return out


def result(df):
    rows = df.collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def talks(seed):
    """Made-up conversations: random ones of few texts, a long one and its beginnings, and copies."""
    rng = random.Random(seed)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["a", "é b", ""])) for c in range(-5, 60) for t in range(rng.randrange(1, 6))]
    rows += [(c, t, "user", "long") for c in range(60, 75) for t in range(5 * (c - 60) + 1)]
    return rows + [(c, t, "user", "copy") for c in range(80, 110) for t in range(2)]


def test_equals_a_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie.subtree_totals, "__defaults__", (60,))
    rows = talks(1)
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    others = spark.createDataFrame([(500,), (7,), (None,)], "conv_id int")
    assert result(conversation_trie(df, others)) == plain(rows, [500, 7])


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, "", ""), (2, 0, "user", "b"), (2, 0, "user", "a"), (3, 5, "user", None)]
    df = spark.createDataFrame([(*r, "") for r in [*rows, (None, 1, "user", "x")]], SCHEMA)
    assert result(conversation_trie(df)) == plain(rows)
    assert conversation_trie(df.limit(0)).collect() == []
