"""Different words never count as equal, however long and regular they are."""

import pytest

from adpulse.llm.decontamination import contamination_report
from adpulse.llm.near_copies import near_copies


def swapped(rounds):
    """Two words of 2**rounds letters: ab becomes abba, then abbabaab, and so on; the other one has a and b exchanged."""
    a, b = "a", "b"
    for _ in range(rounds):
        a, b = a + b, b + a
    return a, b


@pytest.mark.parametrize("rounds", [8, 9, 10, 11, 12])
def test_regular_long_words_differ(spark, documents, rounds):
    a, b = swapped(rounds)
    docs = documents([(1, a, "en"), (2, b, "en"), (3, f"{a} ".upper(), "en")])
    assert {r.doc_id: r.component_id for r in near_copies(docs).collect()} == {1: 1, 2: 2, 3: 1}
    items = spark.createDataFrame([(7, a)], "item_id long, text string")
    assert {r.doc_id: r.contaminated for r in contamination_report(docs, items).collect()} == {1: True, 2: False, 3: True}
