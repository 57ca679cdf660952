import numpy as np

from adpulse.llm.quality import grade_documents


def test_held_out_grades(spark, documents):
    rng = np.random.default_rng(6)
    common, bad, poor = [f"w{i}" for i in range(300)], ["nastyword", "vileword"], ["%%%", "$$$", "###"]
    texts, labels = [], []
    for i in range(900):
        kind = i % 3
        words = list(rng.choice(common, rng.integers(10, 120))) + list(rng.choice([bad, poor, common][kind][: 2 + kind], 3))
        texts.append(" ".join(rng.permutation(words)))
        labels.append((i, int(kind == 2), int(kind == 0)))
    texts += [None, "", "w1 " * 50000]
    known = spark.createDataFrame(labels[:600] + [(None, 1, 0), (901, None, None)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in grade_documents(documents([(i, t, None) for i, t in enumerate(texts)]), known).collect()}
    assert len(got) == len(texts) and all(0 <= r.expected_grade <= 2 for r in got.values())
    assert np.mean([round(got[i].expected_grade) == i % 3 for i in range(600, 900)]) > 0.9
    assert np.mean([got[i].keep == (i % 3 > 0) for i in range(600, 900)]) > 0.97


def test_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert grade_documents(documents([(1, "a", None)]), none).first().keep
    assert grade_documents(documents([]), none).collect() == []
