"""Document quality from supervised subword embeddings.

A document is the average of the learned vectors of its words, its pairs of neighbouring
words and the character grams of its words, each found by hash; a softmax layer over that
average gives the classes.  Vectors and layer are learned together by stochastic gradient
descent in numpy.  Since the layer is linear, every feature's share of the score is known
in advance, so a whole text is scored with one look-up per feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.labelled_texts import held_out, labelled_texts
from roastery.llm.storage import schema_with
from roastery.llm.word_arrays import Words, char_grams, mix, split_words, text_slices

BUCKETS = 1 << 16
GRAM = 3


def _pair_buckets(hashes: np.ndarray) -> np.ndarray:
    """Feature of each pair of neighbouring words; a word said twice is one feature, whatever the word."""
    pairs = (mix(hashes[:-1] * np.uint64(31) + hashes[1:]) % np.uint64(BUCKETS)).astype(np.int64)
    return BUCKETS + np.where(hashes[:-1] == hashes[1:], 0, pairs)


class SubwordClassifier:
    """Averaged hashed word, word-pair and character-gram vectors under a two-class softmax."""

    def __init__(self, size: int = 8, seed: int = 7):
        self.vectors = np.zeros((size, 3 * BUCKETS), dtype=np.float32)
        self.layer = np.random.default_rng(seed).normal(0, 0.5, (size, 2)).astype(np.float32)
        self.bias = np.zeros(2, dtype=np.float32)

    @staticmethod
    def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(text, feature) of every feature in the texts."""
        hashes, counts = words.hashes(), words.counts
        text = np.repeat(np.arange(len(counts)), counts)
        pairs = text[1:] == text[:-1]
        grams, sizes = char_grams(words, np.arange(len(hashes)), GRAM, BUCKETS)
        return np.concatenate([text, text[1:][pairs], np.repeat(text, sizes)]), np.concatenate([
            (hashes % np.uint64(BUCKETS)).astype(np.int64),
            _pair_buckets(hashes)[pairs],
            grams + 2 * BUCKETS,
        ])

    def fit(self, texts: pa.Array, labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.3, seed: int = 7) -> None:
        """Learn from texts labelled 0 and 1, each class with the same total weight."""
        bags = []
        for at in range(0, len(texts), 64):
            part = texts[at : at + 64]
            text, feature = self._features(split_words(part))
            keys, counts = np.unique(text * (3 * BUCKETS) + feature, return_counts=True)
            bounds = np.searchsorted(keys, np.arange(len(part) + 1) * (3 * BUCKETS))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                bags.append((keys[a:b] % (3 * BUCKETS), (counts[a:b] / max(1, counts[a:b].sum())).astype(np.float32)))
        share = np.bincount(labels, minlength=2) / max(1, len(labels))
        weights = 0.5 / np.maximum(share, 1e-9)
        random = np.random.default_rng(seed)
        seen = np.full(3 * BUCKETS, 1e-6, dtype=np.float32)
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            order = random.permutation(len(bags))
            for at in range(0, len(order), batch):
                chosen = [i for i in order[at : at + batch] if len(bags[i][0])]
                if not chosen:
                    continue
                features = np.concatenate([bags[i][0] for i in chosen])
                shares = np.concatenate([bags[i][1] for i in chosen])
                sizes = np.array([len(bags[i][0]) for i in chosen])
                means = np.add.reduceat(self.vectors[:, features] * shares, np.cumsum(sizes) - sizes, axis=1).T
                scores = means @ self.layer + self.bias
                chance = np.exp(scores - scores.max(axis=1, keepdims=True))
                chance /= chance.sum(axis=1, keepdims=True)
                truth = labels[chosen]
                chance[np.arange(len(chosen)), truth] -= 1
                chance *= weights[truth][:, None]
                slope = np.repeat(self.layer @ chance.T, sizes, axis=1) * shares
                np.add.at(seen, features, (slope**2).mean(axis=0))
                slope *= -step / np.sqrt(seen[features])
                for vector, change in zip(self.vectors, slope, strict=True):
                    np.add.at(vector, features, change)
                self.layer -= step * 0.1 * means.T @ chance / len(chosen)
                self.bias -= step * 0.1 * chance.mean(axis=0)

    def scorer(self) -> QualityScorer:
        line = self.layer[:, 1] - self.layer[:, 0]
        return QualityScorer(line @ self.vectors, float(self.bias[1] - self.bias[0]))


class QualityScorer:
    """Each feature's share of the score."""

    def __init__(self, shares: np.ndarray, bias: float):
        self.shares, self.bias = shares.astype(np.float32), bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """Chance of class 1 for each whole text; an empty one has that of the learned bias."""
        words = split_words(texts)
        hashes, counts = words.hashes(), words.counts
        distinct, where, back = np.unique(hashes, return_index=True, return_inverse=True)
        grams, sizes = char_grams(words, where, GRAM, BUCKETS)
        own = self.shares[(distinct % np.uint64(BUCKETS)).astype(np.int64)].astype(np.float64)
        if len(distinct):
            own += np.add.reduceat(self.shares[grams + 2 * BUCKETS], np.cumsum(sizes) - sizes)
        line = own[back]
        features = np.zeros(len(hashes) + 1)
        features[1:] = np.cumsum(1 + sizes[back])
        text = np.repeat(np.arange(len(counts)), counts)
        paired = text[1:] == text[:-1]
        line[1:] += np.where(paired, self.shares[_pair_buckets(hashes)], 0)
        total = np.bincount(text, weights=line, minlength=len(counts))
        number = features[words.first[1:]] - features[words.first[:-1]] + np.maximum(counts - 1, 0)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(number, 1) + self.bias, -30, 30)))


def score_texts(documents: DataFrame, scorer, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``score`` of every row, by a scorer of Arrow text columns."""
    chosen = documents.select(*keep, F.col("text").alias("_text"))
    schema = schema_with(documents.select(*keep), "score double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                scores = pa.array(scorer.score(part.column("_text")), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], scores], names=schema.names)

    return chosen.mapInArrow(score, schema)


def quality_scores(documents: DataFrame, labels: DataFrame, per_class: int = 1000, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold``) for every document.

    Learns from up to ``per_class`` labelled documents of each class outside the held-out
    fold; only texts are inputs.  Null and empty texts get the score of the learned bias.
    Repeated rows and null ids are scored like others.
    """
    texts = labelled_texts(documents, labels, "quality", per_class)
    model = SubwordClassifier()
    model.fit(texts.column("text").combine_chunks(), texts.column("label").to_numpy().astype(np.int64))
    scores = score_texts(documents, model.scorer())
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
