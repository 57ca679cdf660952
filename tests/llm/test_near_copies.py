import re
from itertools import combinations

import numpy as np

from adpulse.llm.components import connected_components
from adpulse.llm.near_copies import near_copies


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def closure(nodes, links):
    label = {n: n for n in nodes}
    while True:
        new = dict(label)
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b])
        if new == label:
            return label
        label = new


def test_components_equal_a_simple_closure(spark):
    rng = np.random.default_rng(5)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 200, (110, 2))] + [(i, i + 1) for i in range(300, 340)] + [(7, 7)]
    label = closure({n for pair in links for n in pair}, links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in label.items() if n != c}


def test_components_equal_a_brute_force_join(documents):
    rng = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "ça"]

    def edited(words, edits):
        words = list(words)
        for _ in range(edits):
            words[rng.integers(len(words))] = str(rng.choice(vocabulary))
        return words

    line = list(rng.choice(vocabulary, 12))
    texts = [None, "", " \n", "one", "One", "one two", "\x0bone\ttwo ", "a b c d e", "a b c d e a b c d e"]
    for size in (30, 60, 60, 200):
        base = list(rng.choice(vocabulary, size))
        texts += [" ".join(edited(base, k)) for k in rng.integers(0, size // 25 + 2, 25)]
        texts += [" ".join(base + list(rng.choice(vocabulary, k))) for k in range(0, size // 2, 5)]
        texts += [" ".join(line + list(rng.choice(vocabulary, 8))) for _ in range(4)] + [" ".join(base).upper()] * 3
    order = rng.permutation(len(texts))
    sets = {int(i): shingles(t) for i, t in zip(order, texts)}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = closure(sets, links)
    got = near_copies(documents([(int(i), t, None) for i, t in zip(order, texts)])).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}
    assert len(got) == len(texts)


def test_empty_table_and_repeated_rows(documents):
    assert near_copies(documents([])).collect() == []
    assert [tuple(r) for r in near_copies(documents([(1, "a b", None), (1, "a b", None)])).collect()] == [(1, 1, 1)] * 2


def test_links_within_a_group_that_its_first_member_is_not_part_of(documents):
    rare, start = " ".join(f"r{i}" for i in range(20)), "s0 s1 s2 s3 "
    x, y = (start + " ".join(f"{c}{i}" for i in range(36)) for c in "xy")
    near_y = y[: y.rindex(" ")] + " z"
    frequent = [(100 + i, text, None) for i, text in enumerate([x, y, near_y] * 6)]
    rows = [(i, f"{rare} {text}", None) for i, text in enumerate([x, y, near_y])]
    got = {r.doc_id: r.component_id for r in near_copies(documents(rows + frequent)).collect()}
    assert [got[0], got[1], got[2]] == [0, 1, 1]
