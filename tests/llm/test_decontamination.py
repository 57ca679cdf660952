import hashlib
import re

import numpy as np

from adpulse.llm.decontamination import contamination_report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        for start in range(max(1, len(item) - 9) if item else 0):
            window = item[start : start + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


def test_report_equals_a_brute_force_search(spark, documents):
    rng = np.random.default_rng(3)
    vocabulary = [*"abcdefgh", "Über", "ça", "x1", "日本"]
    say = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [(i, say(n)) for i, n in enumerate([25, 10, 11, 9, 3, 40])] + [(10, None), (11, "!!"), (12, "common line"), (12, "common line"), (None, "a")]
    texts = [None, "", " . ", "a", "common line", say(400) + " common-LINE " + say(300)]
    texts += [say(30) + ", " + items[k][1].upper() + "; " + say(12) for k in (0, 1, 5, 3, 4)]
    texts += [items[0][1][6:], items[5][1] + " " + items[5][1]] + [say(60) for _ in range(20)]
    docs = documents([(i, t, None) for i, t in enumerate(texts)] + [(5, texts[5], None)])
    got = contamination_report(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(texts) + 1
    known = [i for i in items if i[0] is not None]
    for r in got:
        assert tuple(r)[1:] == expected(texts[r.doc_id], known), r


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert contamination_report(documents([]), nothing).collect() == []
    assert [r.n_hit for r in contamination_report(documents([(1, "a b", None)]), nothing).collect()] == [0]
