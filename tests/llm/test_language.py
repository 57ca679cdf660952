import numpy as np

from adpulse.llm import language

#: Invented languages: each has a few syllables of its own.
SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["schu", "ber", "ung", "ein"], "cc": ["ção", "ñe", "llo", "que"]}


def sentences(lang, count, seed):
    rng = np.random.default_rng(seed)
    return [" ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(rng.integers(3, 30))) for _ in range(count)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = language.LanguageModel(["a", "b"], language.Gru.random(rng, 3), language.Gru.random(rng, 3), rng.normal(size=(6, 2)).astype(np.float32), np.zeros(2, np.float32))
    x, y, mask = rng.integers(97, 101, (9, 5)).astype(np.uint8), np.array([0, 1, 1, 0, 1]), np.ones((9, 5), np.float32)

    def loss():
        return -np.log(model.label(x)[y, :, np.arange(5)]).mean()

    for values, gradient in zip(model.parameters(), model.gradients(x, y, mask), strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, step = values[at], 1e-2
        values[at] = kept + step
        above = loss()
        values[at] = kept - step
        below = loss()
        values[at] = kept
        assert np.isclose((above - below) / (2 * step), gradient[at], rtol=0.05, atol=1e-4)


def test_held_out_documents_are_recognised(documents):
    rows = [(text, lang) for k, lang in enumerate(SYLLABLES) for text in sentences(lang, 120, k)]
    odd = [(None, "aa"), ("", "aa"), ("123 !! 45", "aa"), ("ka", None), ("toka miretoka reka " * 3000, None)]
    docs = documents([(i, *row) for i, row in enumerate(rows + odd)])
    found = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert len(found) == len(rows) + len(odd)
    held = [(found[i].lang_pred, lang) for i, (_, lang) in enumerate(rows) if found[i].held_out]
    assert len(held) > 50 and np.mean([a == b for a, b in held]) >= 0.97
    assert [found[len(rows) + i].lang_pred for i in range(5)] == ["und", "und", "und", "aa", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_without_labels_every_language_is_undetermined(documents):
    assert {r.lang_pred for r in language.identify_languages(documents([(1, "ka to", None), (1, "ka to", None)])).collect()} == {"und"}
    assert language.identify_languages(documents([])).collect() == []
