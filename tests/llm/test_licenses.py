"""Licence statements: family names against a plain search, exact labels, and suppression."""

import random
import re

from adpulse.llm.licenses import FAMILIES, SPAN, WORD, detect_licenses, license_report, signature_rules


def plain(text):
    """Families by a plain search over the list of words."""
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [(i, label) for phrase, label in FAMILIES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in at]
    return len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at}))


def test_families_equal_a_plain_search(spark, documents):
    rng = random.Random(5)
    parts = ["GNU", "general", "Public", "LICENSE", "apache", "license", "CC", "BY", "mit", "é", "x1", "-", ".\n", "\x00", "_"]
    texts = [None, "", "...", "İ MIT License", "cc-by cc_by", "MIT\nLICENSE", "mit licensé", "the mit license " * 3000]
    texts += [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200)]
    got = {r.doc_id: r for r in license_report(documents([(i, t, "en") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text), text and text[:80]
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_exact_labels_and_suppression(spark, documents):
    want = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "Licensed under the Apache License, Version 2.0 (the License)": "apache,apache-2.0",
        "# SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note": "gpl-2.0",
        "Under the GNU Lesser General Public License v2.1 or the MIT License": "lgpl-2.1,mit",
        "GNU Affero General Public License": "agpl",
        "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2": "gpl,gpl-2.0",
        "A general license for the public, by permission of the apache people": "",
    }
    got = license_report(documents([(i, t, "en") for i, t in enumerate(want)])).collect()
    assert {list(want)[r.doc_id]: r.labels for r in got} == want


def test_only_earlier_rules_suppress(spark, documents):
    rules = [(1.0, "inner", "b c"), (0.9, "outer", "a b c d"), (0.8, "last", "c d"), (0.7, "same", "a b c d")]
    found = detect_licenses(documents([(1, "A b, c d", "en"), (2, "b c", "en")]), rules).collect()
    kept = {r.doc_id: {m.label: m.kept for m in r.matches} for r in found}
    assert kept == {1: {"inner": True, "outer": True, "last": False, "same": False}, 2: {"inner": True}}


def test_rules_are_well_formed(spark, documents):
    rules = signature_rules()
    assert len(rules) > 200 and all(re.match("[a-z0-9]+( |$|[(])", p) and 0 < c <= 1 for c, _, p in rules)
    assert max(len(p.split()) for _, _, p in rules) < SPAN
    assert license_report(documents([(1, "mit license", "en")]).limit(0)).collect() == []
