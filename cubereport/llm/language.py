"""Language of every word in mixed text, by a linear-chain conditional random field."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubereport.llm.sampling import hashed_sample
from cubereport.llm.text_model import pieces_of

# Documents to learn from, whole, and the characters of all their texts together.
SAMPLE_ROWS = 3_000
SAMPLE_CHARS = 8_000_000
# Words in a chain; a longer text is labelled chain by chain.
CHAIN_WORDS = 64
BUCKETS = 1 << 16
UNDETERMINED = "und"

_LOW = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
# Byte ranges of a word that are features: prefixes and inner n-grams count from
# its start, suffixes from its end. The whole word is its lexicon entry.
PREFIXES = ((0, 1), (0, 2), (0, 3), (1, 3), (2, 3))
SUFFIXES = (1, 2, 3, 4)


def word_features(data: bytes) -> np.ndarray:
    """A row of feature buckets for each word (run of letters) of lower-cased UTF-8."""
    raw = np.frombuffer(b" " * 8 + data + bytes(9), dtype=np.uint8)
    letter = _LETTER[raw]
    edge = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    eight = np.ndarray((len(raw) - 7,), np.uint64, raw.data, 0, (1,))
    head, tail, size = eight[start], eight[end - 8], end - start
    head &= _LOW[np.minimum(size, 8)]
    values = [(head >> np.uint64(8 * skip)) & _LOW[length] for skip, length in PREFIXES]
    values += [(tail >> np.uint64(64 - 8 * length)) for length in SUFFIXES]
    values.append(head * np.uint64(31) + tail * (size > 8).astype(np.uint64))
    out = np.empty((len(start), len(values)), dtype=np.int32)
    for k, value in enumerate(values):
        out[:, k] = ((value + np.uint64(k + 1)) * np.uint64(0x9E3779B97F4A7C15 + 2 * k)) >> np.uint64(48)
    return out


@dataclass
class ChainModel:
    """Languages, their weight for each feature bucket, and the weight of each transition."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, features: np.ndarray, chain: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over many chains at once.

        ``chain`` and ``place`` say where each word stands. Returns the probability
        of every language for each word, and the expected number of each transition.
        """
        n, length = int(chain[-1]) + 1, int(place.max()) + 1
        score = self.weights[features].sum(axis=1)
        shape = (length, n, len(self.languages))
        emitted, there = np.ones(shape), np.zeros((length, n, 1), dtype=bool)
        emitted[place, chain] = np.exp(score - score.max(axis=1, keepdims=True))
        there[place, chain] = True
        step = np.exp(self.moves)
        forward, backward = np.empty(shape), np.ones(shape)
        forward[0] = emitted[0] / emitted[0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            now = (forward[t - 1] @ step) * emitted[t]
            forward[t] = now / now.sum(axis=1, keepdims=True)
        counts = np.zeros_like(step)
        for t in range(length - 1, 0, -1):
            ahead = emitted[t] * backward[t]
            joint = (forward[t - 1][:, :, None] * ahead[:, None, :]) * step
            counts += (joint / joint.sum(axis=(1, 2), keepdims=True))[there[t, :, 0]].sum(axis=0)
            before = ahead @ step.T
            backward[t - 1] = np.where(there[t], before / before.sum(axis=1, keepdims=True), 1.0)
        both = forward * backward
        both /= both.sum(axis=2, keepdims=True)
        return both[place, chain], counts

    def label(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The mean probability of every language over the words of each text, and the number of words."""
        total, words = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), dtype=np.int64)
        held: list[tuple[int, np.ndarray]] = []

        def finish() -> None:
            if not held:
                return
            sizes = np.array([len(f) for _, f in held])
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            place = within % CHAIN_WORDS
            found, _ = self.marginals(np.concatenate([f for _, f in held]), np.cumsum(place == 0) - 1, place)
            sums = np.add.reduceat(found, np.cumsum(sizes) - sizes)
            np.add.at(total, [i for i, _ in held], sums)
            np.add.at(words, [i for i, _ in held], sizes)
            held.clear()

        waiting = 0
        for i, text in enumerate(texts):
            for piece in pieces_of((text or "").lower().encode("utf-8", "replace")):
                features = word_features(piece)
                if len(features):
                    held.append((i, features))
                    waiting += len(features)
                if waiting > 100_000:
                    finish()
                    waiting = 0
        finish()
        return total / np.maximum(words, 1)[:, None], words


def mixed_chains(passages: list[np.ndarray], labels: np.ndarray, chains: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Code-switched chains: runs of words from randomly chosen passages, one after the other."""
    features, truth = [], []
    for _ in range(chains):
        free = CHAIN_WORDS
        while free:
            at = int(rng.integers(len(passages)))
            run = min(free, int(rng.integers(4, 2 * CHAIN_WORDS)))
            begin = int(rng.integers(max(1, len(passages[at]) - run)))
            part = passages[at][begin:begin + run]
            features.append(part)
            truth.append(np.full(len(part), labels[at]))
            free -= len(part)
    return np.concatenate(features), np.concatenate(truth)


def whole_texts(docs: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> pd.DataFrame:
    """At most ``rows`` documents (lang, text) with some ``chars`` characters in all, chosen by a hash of their ids.

    Each language has an equal part of the characters. Where texts are long, fewer of
    them fit in, but at least the shortest of the sampled ones.
    """
    labelled = docs.where("lang is not null and text is not null")
    sizes = hashed_sample(labelled.select("doc_id", "lang", F.length("text").alias("size")), "doc_id", rows, by="lang").toPandas()
    share = chars / max(1, sizes["lang"].nunique())
    by_lang = sizes.groupby("lang")["size"]
    kept = sizes[(by_lang.cumsum() <= share) | (sizes["size"] == by_lang.transform("min")) & ~sizes.duplicated(["lang", "size"])]
    chosen = docs.sparkSession.createDataFrame(kept[["doc_id"]].dropna().astype("int64"), "doc_id bigint")
    return labelled.join(F.broadcast(chosen.distinct()), "doc_id").select("doc_id", "lang", "text").toPandas().sort_values(["doc_id", "lang", "text"])


def fit_languages(docs: DataFrame, rows: int = SAMPLE_ROWS, steps: int = 120, seed: int = 7) -> ChainModel:
    """Learn from documents (doc_id, text, lang); those with a null lang or text do not count.

    The whole texts of a bounded sample are enough to learn the weights of features
    and transitions, by gradient ascent on the likelihood of mixed chains. Rare
    languages have a minimum of documents among them. Documents of equal hash are
    taken in the order of their ids. Without any document the model knows no language.
    """
    sample = whole_texts(docs, rows)
    found = [(lang, word_features(text.lower().encode("utf-8", "replace"))) for lang, text in zip(sample["lang"], sample["text"])]
    found = [(lang, f) for lang, f in found if len(f)]
    languages = sorted({lang for lang, _ in found})
    model = ChainModel(languages, np.zeros((BUCKETS, len(languages))), np.zeros((len(languages),) * 2))
    if len(languages) < 2:
        return model
    labels = np.array([languages.index(lang) for lang, _ in found])
    rng = np.random.default_rng(seed)
    size = np.zeros_like(model.weights) + 1e-8
    for _ in range(steps):
        features, truth = mixed_chains([f for _, f in found], labels, 64, rng)
        place = np.arange(len(truth)) % CHAIN_WORDS
        chance, moves = model.marginals(features, np.arange(len(truth)) // CHAIN_WORDS, place)
        error = np.eye(len(languages))[truth] - chance
        slope = np.column_stack([np.bincount(features.ravel(), np.repeat(e, features.shape[1]), BUCKETS) for e in error.T])
        seen = np.zeros_like(moves)
        np.add.at(seen, (truth[:-1][place[1:] > 0], truth[1:][place[1:] > 0]), 1)
        size += slope ** 2
        model.weights += 0.3 * slope / np.sqrt(size)
        model.moves += 2.0 * (seen - moves) / len(truth)
    return model


def identify_languages(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its whole text.

    The prediction is the language with the largest mean probability over all words,
    and that mean is the score. ``switched`` is the share left to other languages.
    Null texts and those without a letter are ``und`` with score 0. Of languages that
    are equally likely, the first in the order of their names is taken. Columns named
    lang_pred, score and switched are replaced.
    """
    @F.pandas_udf("lang_pred string, score double, switched double")
    def predicted(text: pd.Series) -> pd.DataFrame:
        if not model.languages:
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(text), "score": 0.0, "switched": 0.0})
        share, words = model.label(list(text))
        known = (words > 0) & np.array([any(map(str.isalpha, t or "")) for t in text], dtype=bool)
        score = np.where(known, np.clip(share.max(axis=1), 0, 1), 0.0)
        name = np.where(known, np.array(model.languages, dtype=object)[share.argmax(axis=1)], UNDETERMINED)
        return pd.DataFrame({"lang_pred": name, "score": score, "switched": np.where(known, 1 - score, 0.0)})

    return (docs.withColumn("_found", predicted("text"))
            .withColumns({c: F.col(f"_found.{c}") for c in ("lang_pred", "score", "switched")}).drop("_found"))
