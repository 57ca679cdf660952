import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.llm.repeated_text import CROWDED, NONE, _stretches, crowded_keys, front_code, merge_runs, read_front_coded, removal_report

strings = st.lists(st.lists(st.text("ab", max_size=9).map(str.encode), max_size=12).map(sorted), max_size=7)


@settings(max_examples=150, deadline=None)
@given(strings)
def test_loser_tree_merges_front_coded_runs(runs):
    coded = [read_front_coded(*front_code(r), 0) for r in runs]
    got = list(merge_runs(coded))
    want = sorted(s for r in runs for s in r)
    assert [s for s, _, _ in got] == want
    for (a, _, _), (b, n, _) in zip(got, got[1:]):
        assert a[:n] == b[:n] and (n == min(len(a), len(b)) or a[n] != b[n])


def expected(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            piece = data[i : i + 100]
            if piece in seen:
                gone[i : i + 100] = True
            seen.add(piece)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_report_equals_a_brute_force_search(documents):
    rng = np.random.default_rng(8)
    say = lambda n: "".join(rng.choice(list("abcdefgh é,"), n))
    passages = [say(n) for n in (99, 100, 101, 130, 260, 800)]
    texts = [None, "", "a" * 99, "a" * 400, "ab" * 300, say(3000)]
    for _ in range(30):
        texts.append("".join(say(rng.integers(0, 90)) + passages[k] for k in rng.integers(0, 6, 3)))
    texts += [texts[8], texts[8][50:] + "x", texts[5][:1500] + "?" + texts[5][1501:], passages[5] * 2]
    got = {r.doc_id: tuple(r)[1:] for r in removal_report(documents([(i, t, None) for i, t in enumerate(texts)])).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts)


def test_empty_table(documents):
    assert removal_report(documents([])).collect() == []


def test_lines_in_many_surroundings_are_spread(documents):
    rng = np.random.default_rng(5)
    say = lambda n: "".join(rng.choice(list("abcdefgh ,"), n))
    lines = [say(53), say(90), say(140)]
    texts = [say(150) + lines[i % 3] + say(150) for i in range(300)]
    docs = documents([(i, t, None) for i, t in enumerate(texts)])
    pairs = docs.select("doc_id", "text")
    most = lambda keys: _stretches(pairs, keys).groupBy("anchor").agg(F.countDistinct("around").alias("n")).agg(F.max("n")).first()[0]
    assert most(NONE) > 80 and most(crowded_keys(pairs)) < CROWDED
    got = {r.doc_id: tuple(r)[1:] for r in removal_report(docs).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts)
