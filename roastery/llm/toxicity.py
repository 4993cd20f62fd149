"""Toxicity from a bidirectional gated recurrent network over windows of words.

Every word enters as its learned vector (none for words that the training texts hold
rarely) and the mean vector of its character trigrams.  Two gated recurrent layers read
each window from both ends, attention pools their states, and a logistic unit scores the
pool.  Windows overlap by half and cover the whole text, whose score is that of its most
toxic window.  Training, in numpy, learns from texts labelled as a whole: each round it
picks the window of every text that the network finds most toxic and learns the text's
label from it.
"""

from __future__ import annotations

from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.labelled_texts import held_out, labelled_texts
from roastery.llm.quality import score_texts
from roastery.llm.word_arrays import Words, char_grams, split_words

WINDOW = 32
STRIDE = 16
GRAM_BUCKETS = 4096
BLOCK = 1024


def windows_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, index of the first word in it) of all windows; a text without words has one empty window."""
    number = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(counts)), number)
    return text, (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * STRIDE


class _Inputs:
    """The distinct words of some texts, and all windows as rows of their numbers."""

    def __init__(self, words: Words, vocabulary: np.ndarray):
        distinct, where, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
        self.grams, self.sizes = char_grams(words, where, 3, GRAM_BUCKETS)
        at = np.searchsorted(vocabulary, distinct)
        known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == distinct if len(vocabulary) else np.zeros(len(distinct), bool)
        self.rows = np.where(known, at + 1, 0)
        self.padding = len(distinct)
        self.back = np.append(back, self.padding)
        self.text, self.start = windows_of(words.counts)
        self.start = self.start + words.first[self.text]
        self.stop = words.first[self.text + 1]

    def only(self, windows: np.ndarray) -> tuple[_Inputs, np.ndarray]:
        """The words of these windows alone, and the windows in their numbers."""
        used, back = np.unique(np.append(windows, self.padding), return_inverse=True)
        part, used = copy(self), used[:-1]
        part.rows, part.sizes, part.padding = self.rows[used], self.sizes[used], len(used)
        first = (np.cumsum(self.sizes) - self.sizes)[used]
        part.grams = self.grams[np.arange(part.sizes.sum()) + np.repeat(first - np.cumsum(part.sizes) + part.sizes, part.sizes)]
        return part, back[:-1].reshape(windows.shape)

    def windows(self, chosen: np.ndarray | slice) -> np.ndarray:
        at = self.start[chosen, None] + np.arange(WINDOW)
        return self.back[np.where(at < self.stop[chosen, None], at, len(self.back) - 1)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ToxicityNetwork:
    """The network's weights; ``score`` works on Arrow text columns."""

    def __init__(self, word_size: int = 8, gram_size: int = 4, hidden: int = 8, seed: int = 3):
        random = np.random.default_rng(seed)
        self.hidden, self.word_size = hidden, word_size
        self.vocabulary = np.empty(0, dtype=np.uint64)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        inputs = word_size + gram_size
        self.weights = {
            "words": np.zeros((1, word_size), dtype=np.float32),
            "grams": normal(GRAM_BUCKETS, gram_size, scale=0.1),
            "enter": normal(inputs, 6 * hidden, scale=inputs**-0.5),
            "enter_bias": np.zeros(6 * hidden, dtype=np.float32),
            "again0": normal(hidden, 3 * hidden, scale=hidden**-0.5),
            "again1": normal(hidden, 3 * hidden, scale=hidden**-0.5),
            "attend": normal(2 * hidden, scale=0.5),
            "leave": normal(2 * hidden, scale=0.5),
            "bias": np.full(1, -1, dtype=np.float32),
        }

    def _enter(self, inputs: _Inputs) -> tuple[np.ndarray, list[np.ndarray]]:
        """Inputs of the distinct words, and what they add to the gates and the new state of either direction.

        The last row, for padding, keeps the state.
        """
        w = self.weights
        x = np.zeros((inputs.padding, len(w["enter"])), dtype=np.float32)
        x[:, : self.word_size] = w["words"][inputs.rows]
        if len(x):
            x[:, self.word_size :] = np.add.reduceat(w["grams"][inputs.grams], np.cumsum(inputs.sizes) - inputs.sizes) / inputs.sizes[:, None]
        gates = np.zeros((len(x) + 1, 6 * self.hidden), dtype=np.float32)
        gates[:-1] = x @ w["enter"] + w["enter_bias"]
        h = self.hidden
        gates[-1, :h] = gates[-1, 3 * h : 4 * h] = 40
        return x, [np.ascontiguousarray(part) for part in np.split(gates, [2 * h, 3 * h, 5 * h], axis=1)]

    def _read(self, gates: list[np.ndarray], windows: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, ...]:
        """States of both directions, attention and scores; ``keep`` collects what the backward pass needs."""
        h, w = self.hidden, self.weights
        states = np.empty((WINDOW, len(windows), 2 * h), dtype=gates[0].dtype)
        for way in (0, 1):
            state = np.zeros((len(windows), h), dtype=gates[0].dtype)
            again = w[f"again{way}"]
            keep_or_reset, renew = again[:, : 2 * h], again[:, 2 * h :]
            own_gate, own_new = gates[2 * way : 2 * way + 2]
            for t in range(WINDOW) if way == 0 else range(WINDOW - 1, -1, -1):
                gate = own_gate.take(windows[:, t], axis=0)
                gate += state @ keep_or_reset
                gate *= 0.5
                np.tanh(gate, out=gate)
                gate *= 0.5
                gate += 0.5
                z, r, u = gate[:, :h], gate[:, h:], state @ renew
                new = r * u
                new += own_new.take(windows[:, t], axis=0)
                np.tanh(new, out=new)
                if keep is not None:
                    keep.append((way, t, z, r, new, state, u))
                state = state - new
                state *= z
                state += new
                states[t, :, h * way : h * (way + 1)] = state
        attention = states @ w["attend"]
        attention[(windows == len(gates[0]) - 1).T] = -1e4
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = (attention[:, :, None] * states).sum(axis=0)
        return states, attention, pooled, pooled @ w["leave"] + w["bias"][0]

    def _window_scores(self, inputs: _Inputs) -> np.ndarray:
        gates = self._enter(inputs)[1]
        blocks = range(0, len(inputs.text), BLOCK)
        return np.concatenate([self._read(gates, inputs.windows(slice(at, at + BLOCK)))[-1] for at in blocks])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Chance that each whole text is toxic: that of its most toxic window."""
        inputs = _Inputs(split_words(texts, lower=True), self.vocabulary)
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, inputs.text, self._window_scores(inputs))
        return 1 / (1 + np.exp(-np.clip(best, -30, 30)))

    def _slopes(self, inputs: _Inputs, x: np.ndarray, gates: list[np.ndarray], windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross entropy with respect to every weight."""
        h, w, kept = self.hidden, self.weights, []
        states, attention, pooled, scores = self._read(gates, windows, kept)
        error = ((_sigmoid(scores) - labels) / len(labels)).astype(np.float32)
        slopes = {name: np.zeros_like(value) for name, value in w.items()}
        slopes["leave"], slopes["bias"] = pooled.T @ error, error.sum(keepdims=True)
        pool = error[:, None] * w["leave"]
        focus = attention * (np.einsum("tnh,nh->tn", states, pool) - np.einsum("nh,nh->n", pooled, pool))
        slopes["attend"] = np.einsum("tn,tnh->h", focus, states)
        from_states = attention[:, :, None] * pool + focus[:, :, None] * w["attend"]
        into_gates = np.zeros((len(x) + 1, 6 * h), dtype=x.dtype)
        carried = {0: 0.0, 1: 0.0}
        for way, t, z, r, new, before, u in reversed(kept):
            again = w[f"again{way}"]
            down = from_states[t, :, h * way : h * (way + 1)] + carried[way]
            to_new = down * (1 - z) * (1 - new**2)
            to_gates = np.concatenate([down * (before - new) * z * (1 - z), to_new * u * r * (1 - r), to_new], axis=1)
            through = np.concatenate([to_gates[:, : 2 * h], to_new * r], axis=1)
            slopes[f"again{way}"] += before.T @ through
            carried[way] = down * z + through @ again.T
            np.add.at(into_gates[:, 3 * h * way : 3 * h * (way + 1)], windows[:, t], to_gates)
        into_gates = into_gates[:-1]
        slopes["enter"], slopes["enter_bias"] = x.T @ into_gates, into_gates.sum(axis=0)
        into_x = into_gates @ w["enter"].T
        np.add.at(slopes["words"], inputs.rows, into_x[:, : self.word_size])
        slopes["words"][0] = slopes["words"][:, 0] = 0  # unknown words, and how much oftener toxic texts hold a word
        np.add.at(slopes["grams"], inputs.grams, np.repeat(into_x[:, self.word_size :] / inputs.sizes[:, None], inputs.sizes, axis=0))
        return slopes

    def fit(self, texts: pa.Array, labels: np.ndarray, rounds: int = 8, steps: int = 20, batch: int = 256, rate: float = 0.02, decay: float = 0.01, seed: int = 3) -> None:
        """Learn from whole texts labelled 1 (toxic) or 0."""
        if not len(texts):
            return
        words = split_words(texts, lower=True)
        hashes, text = words.hashes(), np.repeat(np.arange(len(texts)), words.counts)
        # Words that at least three training texts hold, with how much oftener toxic ones do.
        order = np.lexsort((text, hashes))
        first = np.ones(len(order), dtype=bool)
        first[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
        held, back = np.unique(hashes[order][first], return_inverse=True)
        toxic = np.bincount(back, weights=labels[text[order][first]], minlength=len(held))
        holding = np.bincount(back, minlength=len(held))
        common = holding >= 3
        self.vocabulary = held[common]
        odds = np.log((toxic[common] + 0.5) / (labels.sum() + 1)) - np.log((holding - toxic)[common] + 0.5) + np.log(len(labels) - labels.sum() + 1)
        self.weights["words"] = np.zeros((len(self.vocabulary) + 1, self.word_size), dtype=np.float32)
        self.weights["words"][1:, 0] = odds
        inputs = _Inputs(words, self.vocabulary)
        lead = np.append(self.weights["words"][inputs.rows, 0], -1)
        worst = np.concatenate([lead[inputs.windows(slice(at, at + BLOCK))].max(axis=1) for at in range(0, len(inputs.text), BLOCK)])
        random = np.random.default_rng(seed)
        moment = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in self.weights.items()}
        turn = 0
        for _ in range(rounds):
            order = np.lexsort((worst, inputs.text))
            last = np.append(inputs.text[order][1:] != inputs.text[order][:-1], True)
            chosen = order[last]
            toxic, clean = chosen[labels[inputs.text[chosen]] == 1], chosen[labels[inputs.text[chosen]] == 0]
            others = np.flatnonzero(labels[inputs.text] == 0)
            for _ in range(steps):
                turn += 1
                picks = [random.choice(p, batch // n) for p, n in ((toxic, 2), (clean, 4), (others, 4)) if len(p)]
                picked = np.concatenate(picks)
                own, windows = inputs.only(inputs.windows(picked))
                slopes = self._slopes(own, *self._enter(own), windows, labels[inputs.text[picked]])
                for name, slope in slopes.items():
                    if name == "words":
                        self.weights[name][:, 1:] *= 1 - decay
                    elif name != "bias":
                        self.weights[name] *= 1 - decay
                    mean, square = moment[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope**2 - square)
                    # Vectors of single words and grams learn slowly, lest the network know texts by their rare words.
                    own = 0.1 * rate if name in ("words", "grams") else rate
                    self.weights[name] -= own * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-6)
            worst = self._window_scores(inputs)


def toxicity_scores(
    documents: DataFrame, labels: DataFrame, per_class: int = 1000, threshold: float = 0.5, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns, held_out, score and predicted (1 from ``threshold``) for every document.

    Learns from up to ``per_class`` labelled documents of each class outside the held-out
    fold; only texts are inputs.  Null and empty texts are scored as one empty window.
    Repeated rows and null ids are scored like others.
    """
    texts = labelled_texts(documents, labels, "toxic", per_class)
    network = ToxicityNetwork()
    network.fit(texts.column("text").combine_chunks(), texts.column("label").to_numpy().astype(np.int64))
    scores = score_texts(documents, network, keep)
    return scores.select(*keep, held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
