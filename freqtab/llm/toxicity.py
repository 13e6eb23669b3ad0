"""Toxicity of whole texts: a bidirectional gated recurrent network with attention.

Each word enters as the sum of its own learned vector and the mean vector of
its character 4-grams, so that unseen spellings of a learned stem are
recognised. Windows of ``WINDOW`` words, each overlapping half of the next,
are read in both directions; attention weighs the words of a window, and one
output gives the window's log-odds. A text's log-odds are the mean over all of
its windows, each weighed by its own odds: close to the highest and never above
it. So a few words can decide about a text of any length, and length alone
decides nothing.

The network is trained in numpy on a bounded sample of labelled texts. Only
the text's label is known, and that mean passes the blame on to the windows that
caused it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqtab.llm.hashed_text import batches, hash_batch, word_sections
from freqtab.llm.labelled import labelled_texts

WINDOW = 32
WORD_BITS, GRAM_BITS = 14, 15
INPUT, HIDDEN = 8, 8
SCORED_BYTES, SECTION_WORDS = 1 << 17, WINDOW // 2 * 1000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _per_row(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows of ``values`` that share an index."""
    return np.stack([np.bincount(rows, column, size) for column in values.T], axis=1).astype(np.float32)


class Windows:
    """The words of a batch of texts as hashed inputs, and every text's overlapping windows over them."""

    def __init__(self, texts: list[bytes]):
        batch = hash_batch([text.lower() for text in texts])
        self.n_words = len(batch.word_hash)
        self.words = (batch.word_hash & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)
        grams, valid = batch.grams(4, GRAM_BITS)
        at = np.flatnonzero(valid)
        # A 4-gram belongs to the word that its second byte lies in.
        owner = np.searchsorted(batch.word_start, at + 1, "right") - 1
        inside = (owner >= 0) & (at + 1 < batch.word_end[owner]) if self.n_words else np.zeros(len(at), bool)
        self.grams, self.owner = grams[at[inside]].astype(np.int64), owner[inside]
        self.share = (1 / np.maximum(np.bincount(self.owner, minlength=self.n_words), 1)).astype(np.float32)
        lengths = batch.last_word - batch.first_word
        count = np.maximum(-(-lengths // (WINDOW // 2)) - 1, 1)
        self.first = np.concatenate(([0], np.cumsum(count)[:-1]))
        self.text = np.repeat(np.arange(len(texts)), count)
        begin = batch.first_word[self.text] + (np.arange(len(self.text)) - self.first[self.text]) * (WINDOW // 2)
        index = begin[:, None] + np.arange(WINDOW)
        self.real = index < batch.last_word[self.text][:, None]
        self.index = np.where(self.real, index, self.n_words)


def pool_odds(odds: np.ndarray, first: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's mean log-odds, windows weighed by their odds, and its derivative by each window's log-odds."""
    part = np.exp(odds - np.maximum.reduceat(odds, first)[text])
    weight = part / np.add.reduceat(part, first)[text]
    pooled = np.add.reduceat(weight * odds, first)
    return pooled, weight * (1 + odds - pooled[text])


class ToxicityModel:
    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        # Vectors start near zero, so that words never trained on say nothing.
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.p = {
            "words": draw(1 << WORD_BITS, INPUT) * 0.003, "grams": draw(1 << GRAM_BITS, INPUT) * 0.01, "enter": draw(2, INPUT, 3 * HIDDEN),
            "shift": np.zeros((2, 1, 3 * HIDDEN), np.float32), "carry": draw(2, HIDDEN, 3 * HIDDEN),
            "look": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.array([-4.0], np.float32)}

    def forward(self, w: Windows) -> tuple[np.ndarray, dict]:
        """Log-odds of each text, and what the backward pass needs."""
        odds, kept = self.window_odds(w, training=True)
        pooled, blame = pool_odds(odds, w.first, w.text)
        return pooled, kept | {"blame": blame}

    def window_odds(self, w: Windows, training: bool = False) -> tuple[np.ndarray, dict]:
        """Log-odds of each window; the states of all steps are only kept in training."""
        p = self.p
        chars = np.zeros((w.n_words, INPUT), np.float32)
        if len(w.grams):
            starts = np.flatnonzero(np.diff(w.owner, prepend=-1))
            chars[w.owner[starts]] = np.add.reduceat(p["grams"][w.grams], starts, axis=0)
        x = np.concatenate((p["words"][w.words] + chars * w.share[:, None], np.zeros((1, INPUT), np.float32)))
        entered = x @ p["enter"] + p["shift"]
        h = np.zeros((2, len(w.index), HIDDEN), np.float32)
        steps = []
        states = np.empty((WINDOW, len(w.index), 2 * HIDDEN), np.float32)
        for t in range(WINDOW):
            a = np.stack((entered[0][w.index[:, t]], entered[1][w.index[:, WINDOW - 1 - t]]))
            u = h @ p["carry"]
            gates = _sigmoid(a[..., :2 * HIDDEN] + u[..., :2 * HIDDEN])
            reset, update = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(a[..., 2 * HIDDEN:] + reset * u[..., 2 * HIDDEN:])
            if training:
                steps.append((h, reset, update, new, u[..., 2 * HIDDEN:]))
            h = h + update * (new - h)
            states[t, :, :HIDDEN], states[WINDOW - 1 - t, :, HIDDEN:] = h[0], h[1]
        look = np.where(w.real.T, states @ p["look"], -30.0)
        weight = np.exp(look - look.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        odds = np.where(w.real[:, 0], pooled @ p["out"], 0) + p["bias"][0]
        return odds, {"x": x, "steps": steps, "states": states, "weight": weight, "pooled": pooled}

    def gradients(self, w: Windows, kept: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Derivative of the loss by each parameter; ``error`` is that by each text's log-odds."""
        p, g = self.p, {}
        d_odds = (error[w.text] * kept["blame"]).astype(np.float32)
        g["bias"] = np.array([d_odds.sum()])
        d_odds = d_odds * w.real[:, 0]
        g["out"] = d_odds @ kept["pooled"]
        d_pooled = d_odds[:, None] * p["out"]
        states, weight = kept["states"], kept["weight"]
        towards = states @ p["out"] * d_odds
        d_look = weight * (towards - (weight * towards).sum(axis=0)) * w.real.T
        g["look"] = np.einsum("tn,tnh->h", d_look, states)
        d_states = weight[..., None] * d_pooled + d_look[..., None] * p["look"]
        d_h = np.zeros((2, len(w.index), HIDDEN), np.float32)
        d_entered = np.zeros((2, w.n_words + 1, 3 * HIDDEN), np.float32)
        g["carry"] = np.zeros_like(p["carry"])
        d_steps = np.empty((2, WINDOW, len(w.index), 3 * HIDDEN), np.float32)
        for t in reversed(range(WINDOW)):
            h, reset, update, new, u = kept["steps"][t]
            d_h = d_h + np.stack((d_states[t, :, :HIDDEN], d_states[WINDOW - 1 - t, :, HIDDEN:]))
            d_new = d_h * update * (1 - new * new)
            d_update = d_h * (new - h) * update * (1 - update)
            d_reset = d_new * u * reset * (1 - reset)
            d_u = np.concatenate((d_reset, d_update, d_new * reset), axis=2)
            g["carry"] += h.transpose(0, 2, 1) @ d_u
            d_h = d_h * (1 - update) + d_u @ p["carry"].transpose(0, 2, 1)
            d_a = np.concatenate((d_reset, d_update, d_new), axis=2)
            d_steps[0, t], d_steps[1, WINDOW - 1 - t] = d_a[0], d_a[1]
        for side in (0, 1):
            d_entered[side] = _per_row(w.index.T.ravel(), d_steps[side].reshape(-1, 3 * HIDDEN), w.n_words + 1)
        g["shift"] = d_entered.sum(axis=1, keepdims=True)
        g["enter"] = kept["x"].T @ d_entered
        d_x = (d_entered @ p["enter"].transpose(0, 2, 1)).sum(axis=0)[:-1]
        g["words"] = _per_row(w.words, d_x, 1 << WORD_BITS)
        g["grams"] = _per_row(w.grams, (d_x * w.share[:, None])[w.owner], 1 << GRAM_BITS)
        return g

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability that each text is toxic; an empty text has that of saying nothing."""
        out = []
        for batch in batches(texts, SCORED_BYTES):
            if len(batch[0]) > SCORED_BYTES:
                # Sections overlap by half a window, so that their windows are those of the whole text.
                odds = [self.window_odds(Windows([part]))[0] for part in word_sections(batch[0], SECTION_WORDS, WINDOW // 2)]
                out.append(pool_odds(np.concatenate(odds), np.zeros(1, np.int64), np.zeros(sum(map(len, odds)), np.int64))[0])
            else:
                windows = Windows(batch)
                out.append(pool_odds(self.window_odds(windows)[0], windows.first, windows.text)[0])
        return _sigmoid(np.concatenate(out).astype(np.float64)) if out else np.zeros(0)


def train_toxicity(texts: list[bytes], labels: np.ndarray, reads: int = 6000, rate: float = 0.02, batch_bytes: int = 20_000,
                   seed: int = 1) -> ToxicityModel:
    """Fit the network by stochastic gradient descent with steps scaled per parameter (Adam).

    The texts are gone through, in new batches each time, until about ``reads`` texts have been read. Without texts the network stays as drawn, close to "not toxic".
    """
    model = ToxicityModel(seed)
    rng = np.random.default_rng(seed)
    mean = {name: np.zeros_like(value) for name, value in model.p.items()}
    square = {name: np.zeros_like(value) for name, value in model.p.items()}
    step = 0
    epochs = -(-reads // len(texts)) if texts else 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        done = 0
        for batch in batches([texts[i] for i in order], batch_bytes):
            target = labels[order[done:done + len(batch)]]
            done += len(batch)
            windows = Windows(batch)
            odds, kept = model.forward(windows)
            step += 1
            now = rate * (1 - 0.9 * (epoch + done / len(texts)) / epochs)
            for name, slope in model.gradients(windows, kept, (_sigmoid(odds) - target) / len(batch)).items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope * slope - square[name])
                model.p[name] -= (now * mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return model


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", text_col: str = "text",
                       id_col: str = "doc_id", max_texts: int = 4000) -> ToxicityModel:
    """Train on at most ``max_texts`` labelled texts, the bound on what reaches the driver."""
    return train_toxicity(*labelled_texts(docs, labels, label_col, text_col, id_col, max_texts))


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """Probability that a whole text is toxic, as a column for ``docs``; a null text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.to_pylist()))

    return score(F.col(text_col).cast("binary"))
