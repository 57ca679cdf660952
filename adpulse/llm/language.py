"""Language identification with a bidirectional gated recurrent network over bytes.

The network is trained in NumPy by backpropagation through time on a bounded sample. It reads texts in windows of
WINDOW bytes, gives every byte a probability for each language, and a document the mean over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.text import blocks

WINDOW = 64
UNDETERMINED = "und"
#: The training sample of a language: about so many whole texts, cut into windows, and the most windows taken from all of them.
SAMPLE_ROWS, SAMPLE_WINDOWS = 800, 2500
#: Characters of a training window; with some of two bytes it still fits WINDOW bytes.
_CUT = WINDOW * 7 // 8
_BATCH = 4096
_ONE_HOT = np.eye(256, dtype=np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _softmax(x: np.ndarray) -> np.ndarray:
    """Over the first axis, in place."""
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x /= x.sum(axis=0)
    return x


@dataclass
class Gru:
    """One direction. gates and new hold each byte's input to the gates and the candidate; u_* are recurrent."""

    gates: np.ndarray  # 256 x 2H: update, reset
    new: np.ndarray  # 256 x H
    u_gates: np.ndarray  # H x 2H
    u_new: np.ndarray  # H x H

    @classmethod
    def random(cls, rng: np.random.Generator, size: int) -> Gru:
        shapes = (256, 2 * size), (256, size), (size, 2 * size), (size, size)
        return cls(*(rng.normal(0, size**-0.5, s).astype(np.float32) for s in shapes))

    def step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        gate = self.gates.take(x, axis=0)
        gate += h @ self.u_gates
        _sigmoid(gate)
        size = h.shape[1]
        held = h @ self.u_new
        new = held * gate[:, size:]
        new += self.new.take(x, axis=0)
        np.tanh(new, out=new)
        return new + gate[:, :size] * (h - new), gate, held, new

    def states(self, x: np.ndarray) -> np.ndarray:
        """States after each of the T steps over x (T x B)."""
        out = np.empty((*x.shape, self.u_new.shape[0]), np.float32)
        h = np.zeros(out.shape[1:], np.float32)
        for t, row in enumerate(x):
            out[t] = h = self.step(row, h)[0]
        return out

    def gradients(self, x: np.ndarray, d_out: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of the loss gradients at each state."""
        size, h, saved = self.u_new.shape[0], np.zeros(d_out.shape[1:], np.float32), []
        for row in x:
            after, *rest = self.step(row, h)
            saved.append((h, *rest))
            h = after
        out = [np.zeros_like(p) for p in (self.gates, self.new, self.u_gates, self.u_new)]
        d_h = np.zeros_like(h)
        for t in range(len(x) - 1, -1, -1):
            h, gate, held, new = saved[t]
            update, reset = gate[:, :size], gate[:, size:]
            d_h = d_h + d_out[t]
            d_new = d_h * (1 - update) * (1 - new * new)
            d_held = d_new * reset
            d_gate = np.concatenate([d_h * (h - new), d_new * held], axis=1) * gate * (1 - gate)
            seen = _ONE_HOT[x[t]].T
            out[0] += seen @ d_gate
            out[1] += seen @ d_new
            out[2] += h.T @ d_gate
            out[3] += h.T @ d_held
            d_h = d_h * update + d_gate @ self.u_gates.T + d_held @ self.u_new.T
        return out


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Gru
    backward: Gru
    output: np.ndarray  # 2H x languages
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [*vars(self.forward).values(), *vars(self.backward).values(), self.output, self.bias]

    def label(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of each language at each byte: languages x T x B."""
        return self._label(self.forward.states(x), self.backward.states(x[::-1])[::-1])

    def _label(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        size = ahead.shape[2]
        scores = self.output[:size].T @ ahead.reshape(-1, size).T + self.output[size:].T @ back.reshape(-1, size).T
        return _softmax(scores + self.bias[:, None]).reshape(-1, *ahead.shape[:2])

    def gradients(self, x: np.ndarray, y: np.ndarray, mask: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy of the unmasked bytes' labels."""
        ahead, back = self.forward.states(x), self.backward.states(x[::-1])[::-1]
        both = np.concatenate([ahead, back], axis=2)
        error = np.moveaxis(self._label(ahead, back), 0, 2).copy()
        error[:, np.arange(len(y)), y] -= 1
        error *= mask[:, :, None] / mask.sum()
        d_both = error @ self.output.T
        size = ahead.shape[2]
        flat = both.reshape(-1, 2 * size), error.reshape(-1, error.shape[2])
        return [*self.forward.gradients(x, d_both[:, :, :size]), *self.backward.gradients(x[::-1], d_both[::-1, :, size:]), flat[0].T @ flat[1], flat[1].sum(axis=0)]

    def document_probabilities(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The mean over all bytes of each text (texts x languages); zeros for an empty text."""
        x, mask, owner = windows(data, bounds)
        total = np.zeros((len(bounds) - 1, len(self.languages)))
        for at in range(0, x.shape[1], _BATCH):
            part = slice(at, at + _BATCH)
            for c, p in enumerate(self.label(x[:, part])):
                total[:, c] += np.bincount(owner[part], np.einsum("tb,tb->b", p, mask[:, part]), len(total))
        return total / np.maximum(1, np.diff(bounds))[:, None]


def windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts texts into windows: bytes and mask (WINDOW x n), and the text of each window."""
    count = -(-np.diff(bounds) // WINDOW)
    owner = np.repeat(np.arange(len(count)), count)
    start = bounds[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    at = start + np.arange(WINDOW)[:, None]
    mask = at < bounds[owner + 1]
    return np.where(mask, data[np.minimum(at, max(0, len(data) - 1))] if len(data) else np.uint8(0), 0).astype(np.uint8), mask.astype(np.float32), owner


def fit(samples: list[tuple[bytes, str]], hidden: int = 8, epochs: int = 8, rate: float = 0.03, seed: int = 7) -> LanguageModel:
    """Trains on (text, language) samples with Adam; each language weighs the same."""
    languages = sorted({lang for _, lang in samples}) or [UNDETERMINED]
    rng = np.random.default_rng(seed)
    model = LanguageModel(languages, Gru.random(rng, hidden), Gru.random(rng, hidden), rng.normal(0, 0.3, (2 * hidden, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    if len(languages) < 2:
        return model
    bounds = np.cumsum([0, *(len(text) for text, _ in samples)])
    x, mask, owner = windows(np.frombuffer(b"".join(text for text, _ in samples), np.uint8), bounds)
    y = np.array([languages.index(lang) for _, lang in samples])[owner]
    mask = mask * (len(y) / len(languages) / np.maximum(1, np.bincount(y, minlength=len(languages))))[y].astype(np.float32)
    parameters = model.parameters()
    first, second, steps = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    size = min(256, len(y))
    total = epochs * (len(y) // size)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y) - size + 1, size):
            part, steps = order[at : at + size], steps + 1
            now = rate * (1 - steps / (total + 1))
            for p, g, m, v in zip(parameters, model.gradients(x[:, part], y[part], mask[:, part]), first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= (now * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.99**steps)) + 1e-8)).astype(np.float32)
    return model


def training_sample(docs: DataFrame, rows: int = SAMPLE_ROWS, windows: int = SAMPLE_WINDOWS) -> list[tuple[bytes, str]]:
    """Windows of up to WINDOW bytes and their languages: at most `windows` of each, from anywhere in about `rows` whole texts.

    Texts and windows are chosen by hash, so all parts of a text have the same chance. Rows without text, letters or lang are
    left out. The driver holds languages x windows x WINDOW bytes at most.
    """
    labelled = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in docs.filter(F.col("lang").isNotNull()).groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows / n))))[F.col("lang")]
    passing = labelled.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) < share * 1_000_003)
    cut = passing.select("lang", "doc_id", F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_CUT}}}"), 0)).alias("at", "text"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("at", "text", "doc_id"), "text")
    chosen = cut.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= windows).orderBy("lang", "nth")
    return [(r["text"].encode(), r["lang"]) for r in chosen.select("lang", "text").collect()]


def with_noise(samples: list[tuple[bytes, str]], seed: int = 11) -> list[tuple[bytes, str]]:
    """Adds as many windows as a language has that are no language, labelled UNDETERMINED: random letters and encoded data.

    A model trained on them rejects such texts instead of naming the language that they resemble most.
    """
    rng = np.random.default_rng(seed)
    letters = np.array(sorted({c for text, _ in samples for c in text.decode() if c.isalpha() and c.islower()}) or list("abc"))
    encoded = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"))
    noise = []
    for i in range(len(samples) // max(1, len({lang for _, lang in samples}))):
        text = rng.choice([letters, letters[:26], encoded, encoded[-12:], encoded[26:52]][i % 5], _CUT)
        if i % 5 in (0, 1, 4):
            text[rng.random(_CUT) < 1 / rng.integers(4, 12)] = " "
        noise.append(("".join(text).encode()[:WINDOW].decode(errors="ignore").encode(), UNDETERMINED))
    return samples + noise


def without_data(docs: DataFrame) -> DataFrame:
    """docs with only those words in text that hold neither digit nor @: numbers, addresses and keys say nothing about its language."""
    return docs.withColumn("text", F.regexp_replace("text", r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+", " "))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (the mean probability of lang_pred over all bytes) of each row of docs.

    A text that is null, empty or without a letter is UNDETERMINED with score 0. So is every text, if the model has learned no
    language. A model that has learned noise as well calls UNDETERMINED what it takes for that. Ties go to the first language by name. Repeated rows are judged one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            letters = batch.column(2).to_numpy(zero_copy_only=False)
            for b in blocks(batch.column(1)):
                has = letters[b.first : b.first + len(b.bounds) - 1].astype(bool)
                p = np.column_stack([model.document_probabilities(b.data, b.bounds), np.zeros(len(has))])
                best = np.where(has, p[:, :-1].argmax(axis=1), len(model.languages))
                score = np.where(has, np.clip(p[np.arange(len(p)), best], 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(b.first, len(has)), pa.array(names[best], pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return rows.mapInArrow(label, "doc_id long, lang_pred string, score double")


def held_out() -> F.Column:
    """A fixed quarter of all documents, by the CRC-32 of doc_id as text, which training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learns from the documents that are not held out and have a lang, and predicts the language of every document."""
    found = predict(docs, fit(training_sample(docs.filter(~held_out()))))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
