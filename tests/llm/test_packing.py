from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adpulse.llm.packing import byte_level_encoder, pack_documents, packing_report, plan_places


def test_ids_equal_those_of_the_tokenizers_library(tokenizer_file):
    known = Tokenizer.from_file(tokenizer_file)
    texts = ["", " ", "It's 12 o'clock,  isn't it?\n\n x", "l'été — ça va…", "日本語 ٣   x", "tab\tab\x1c\x1dc\x85d", "a <|endoftext|> b", "ñandú ²½ 5€", "a\r\n\r\nb  \n"]
    for text in texts:
        assert np.frombuffer(byte_level_encoder(tokenizer_file).encode(text), "<u4").tolist() == known.encode(text, add_special_tokens=False).ids, text


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), max_size=25))
def test_plan_places_every_piece_once_without_gaps(histogram):
    bins, seen = defaultdict(list), defaultdict(list)
    for length, rank, count, first, each, offset in plan_places(histogram.items(), 40).tolist():
        seen[length] += range(rank, rank + count)
        for i in range(count):
            bins[first + i // each].append((offset + i % each * length, length))
    assert {k: sorted(v) for k, v in seen.items()} == {k: list(range(n)) for k, n in histogram.items()}
    for parts in bins.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 40
    total = sum(k * n for k, n in histogram.items())
    assert len(bins) <= 11 / 9 * max(-(-total // 40), sum(n for k, n in histogram.items() if k > 20)) * 1.25 + 1


def test_sequences_hold_every_document_once(spark, documents, tokenizer_file):
    texts = [None, "", "one two three", "one two three", "word " * 90, "x y " * 30, "end."]
    docs = documents([(i, t, None) for i, t in enumerate(texts)] + [(2, texts[2], None)])
    packed = pack_documents(docs, tokenizer_file, capacity=32).collect()
    known = Tokenizer.from_file(tokenizer_file)
    by_doc, by_sequence = defaultdict(list), defaultdict(int)
    for r in packed:
        by_doc[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence[r.sequence_id]
        by_sequence[r.sequence_id] += r.length
    assert max(by_sequence.values()) <= 32
    for i, text in enumerate(texts):
        want = [*known.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted(by_doc[i])
        if i == 2:  # this row came twice
            assert len(pieces) == 2 and pieces[0] == pieces[1]
            pieces = pieces[:1]
        assert sum((ids for _, _, ids in pieces), []) == want
        assert all(len(ids) == 32 for _, _, ids in pieces[1:])


def test_packing_fills_sequences_from_all_tasks_without_shuffling_ids(spark, documents, tokenizer_file):
    docs = documents([(i, "word " * (i % 7), None) for i in range(300)]).repartition(5)
    packed = pack_documents(docs, tokenizer_file, capacity=32)
    assert "Exchange" not in packed._jdf.queryExecution().executedPlan().toString()
    rows, filled = packed.collect(), defaultdict(int)
    assert sorted(r.doc_id for r in rows) == list(range(300))
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) == 32
    assert len(filled) == -(-sum(r.length for r in rows) // 32)
    assert pack_documents(documents([]), tokenizer_file).collect() == []


def test_report_of_an_empty_table_is_empty(documents, tokenizer_file):
    assert packing_report(documents([]), tokenizer_file).collect() == []


def test_long_white_space_has_the_ids_of_the_tokenizers_library(tokenizer_file):
    encoder, library = byte_level_encoder(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    for n, spaces in ((2_000_000, " "), (2_000_000, "\t"), (2_000_000, "\n"), (5000, " \n\t"), (3000, "\u3000 "), (999, "\xa0"), (1000, "\n")):
        run = (spaces * n)[:n]
        for text in (run, f"a{run}b", f"語{run}語", f"!{run}<|endoftext|>{run} é漢"):
            got = np.frombuffer(encoder.encode(text), "<u4")
            assert np.array_equal(got, library.encode(text, add_special_tokens=False).ids), (n, spaces, text[:3])
