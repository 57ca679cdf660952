"""Each stage of the corpus pipeline on made-up documents with nulls, repeated rows and an empty table."""

import base64
import random

import pytest

import corpus_pipeline as CP
from tests.llm.test_language import SYLLABLES, sentences

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
EMPTY, NULL = (900, "", "aa"), (901, None, None)


@pytest.fixture
def stage(spark, documents, tmp_path):
    items = [(1, " ".join(f"item{i}" for i in range(12))), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    functions = dict(CP.STAGES)

    def run(name, rows):
        docs = documents(rows).select(COLUMNS)
        got = functions[name](spark, docs, str(tmp_path))
        assert name == "packing" or got.columns == COLUMNS
        return sorted(got.collect(), key=lambda r: r.doc_id)

    return run


def ids(rows):
    return [r.doc_id for r in rows]


def test_language_drops_noise_and_keeps_short_texts(stage):
    rng = random.Random(1)
    clean = [(i, text, lang) for k, lang in enumerate(SYLLABLES) for i, text in enumerate(sentences(lang, 150, k), 200 * k)]
    short = [(800, "schuberung ein", None), (801, "kato mireto", "aa"), (801, "kato mireto", "aa"), (802, "toka mire 4970190306279289 0a4b@x.org token=8fd9898497c475388 reka", "aa")]
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz     ", k=n)) for n in (60, 300, 3000)] + [base64.b64encode(rng.randbytes(400)).decode(), "12 34", ""]
    got = stage("language", clean + short + [(910 + i, t, "aa") for i, t in enumerate(noise)] + [NULL])
    assert ids(got) == sorted(r[0] for r in clean + short)


def test_near_copies_keep_one_of_each_group(stage):
    text = " ".join(f"w{i}" for i in range(60))
    got = stage("near_copies", [(5, text, "aa"), (3, text + " more", None), (4, text.upper(), "aa"), (3, text + " more", None), (9, "other words", "aa"), EMPTY, NULL])
    assert ids(got) == [3, 3, 9, 900, 901]


def test_decontamination_drops_documents_with_benchmark_passages(stage):
    hit = "see " + ", ".join(f"Item{i}" for i in range(1, 11))
    got = stage("decontamination", [(1, hit, "aa"), (1, hit, "aa"), (2, hit[:-8], "aa"), EMPTY, NULL])
    assert ids(got) == [2, 900, 901]


def test_personal_data_goes_and_counts_follow(stage):
    got = stage("personal_data", [(1, "ask ann@lee.org", "aa"), (1, "ask ann@lee.org", "aa"), (2, "ask Ann", "aa"), EMPTY, NULL])
    assert ids(got) == [1, 1, 2, 900, 901] and got[0] == got[1] and "ann@lee" not in got[0].text
    assert [r.text for r in got[2:]] == ["ask Ann", "", None] and [r.n_chars for r in got] == [15, 15, 7, 0, None]


def test_packing_places_every_document(stage):
    got = stage("packing", [(1, "one two", "aa"), (1, "one two", "aa"), EMPTY, NULL])
    assert ids(got) == [1, 1, 900, 901] and len({(r.sequence_id, r.offset) for r in got}) == 4


@pytest.mark.parametrize("name", [name for name, _ in CP.STAGES])
def test_empty_tables_stay_empty(stage, name):
    assert stage(name, []) == []
