"""Toxicity by weak supervision: many weak voters, a label model, a linear classifier."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubereport.llm.quality import rated_sample
from cubereport.llm.text_model import OrdinalModel, fit_ordinal, text_codes, with_grade_shares

# Documents to learn from (two thirds of them rated, the others taken from all), and the number of lexicon words that vote.
SAMPLE_ROWS = 12_000
LEXICON_WORDS = 100
# Voters correlate, beyond what the label explains, from here on; less is chance among rare words.
LEAST_CORRELATION = 0.3
# The classifier learns from a document without a rating if the label model is this sure that it is clean or toxic.
SURELY_CLEAN, SURELY_TOXIC = 0.05, 0.9

# Patterns that often go with abuse. The label model finds out what each is worth.
PATTERNS = {
    "shouting": re.compile(r"\b[A-Z]{4,}(?:\s+[A-Z]{4,})+"),
    "exclamations": re.compile(r"!{2,}"),
    "masked_word": re.compile(r"\b\w+\*+\w+\b"),
    "addressed_insult": re.compile(r"\byou(?:'re| are)? (?:a |an |such )", re.IGNORECASE),
}


def mine_lexicon(documents: list[np.ndarray], toxic: np.ndarray, words: int = LEXICON_WORDS) -> np.ndarray:
    """Codes of the words that most clearly go with toxic documents, strongest first."""
    if not documents:
        return np.empty(0, np.uint64)
    codes, at = np.unique(np.concatenate(documents), return_inverse=True)
    label = np.repeat(toxic.astype(float), [len(d) for d in documents])
    hits, seen = np.bincount(at, label), np.bincount(at)
    rate = (hits + toxic.mean()) / (seen + 1)
    strength = np.where((hits >= 3) & (rate > 0.5), hits * np.log(rate / max(toxic.mean(), 1e-9)), 0.0)
    order = np.argsort(-strength, kind="stable")[:words]
    return codes[order[strength[order] > 0]]


def words_and_patterns(text: str | None) -> np.ndarray:
    """The word codes of a text and, as codes from 0 on, the numbers of the patterns in it."""
    found = [k for k, pattern in enumerate(PATTERNS.values()) if text and pattern.search(text)]
    return np.concatenate([np.array(found, dtype=np.uint64), text_codes(text, letters_only=True)])


def votes(documents: list[np.ndarray], voters: np.ndarray) -> np.ndarray:
    """A row for each document and a column for each voter's code: 1 where the document has it."""
    return np.array([np.isin(voters, codes) for codes in documents], dtype=np.float32)


def label_posteriors(ballots: np.ndarray, rated: np.ndarray, rater_accuracy: float = 0.98,
                     rounds: int = 10, prior: float | None = None) -> np.ndarray:
    """Probability that each document is toxic, from all votes.

    The generative model draws a hidden label and then the votes, each voter with
    its own hit rate in either class. Expectation maximisation estimates the
    rates. A human rating (1, 0, or NaN for none) is one more voter, of a given
    accuracy, which keeps the hidden label to its meaning. Voters that still agree
    once the label is known count as one: each voter's evidence is divided by its
    total correlation with all voters. ``prior`` is the share of toxic documents,
    by default that among the ratings.
    """
    rater = np.select([rated == 1, rated == 0], [1.0, -1.0], 0.0) * np.log(rater_accuracy / (1 - rater_accuracy))
    prior = float(np.clip(np.nanmean(rated) if prior is None else prior, 1e-3, 0.5))
    # The rates are first taken from the ratings alone: without one, a document says nothing yet.
    posterior, counted = (rater > 0).astype(float), rater != 0
    for _ in range(rounds):
        toxic, clean = (posterior * counted).astype(np.float32), ((1 - posterior) * counted).astype(np.float32)
        hit = (toxic @ ballots + 0.05) / (toxic.sum() + 1)
        miss = (clean @ ballots + 0.05) / (clean.sum() + 1)
        rest = (ballots - np.outer(toxic, hit) - np.outer(clean, miss))[counted]
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-6
        correlation = (rest.T @ rest) / len(rest) / np.outer(spread, spread)
        strong = np.where(correlation > LEAST_CORRELATION, correlation, 0)
        np.fill_diagonal(strong, 1)
        share = 1 / strong.sum(axis=1)
        yes, no = np.log(hit / miss) * share, np.log((1 - hit) / (1 - miss)) * share
        odds = rater + np.log(prior / (1 - prior)) + ballots @ (yes - no) + no.sum()
        posterior, counted = 1 / (1 + np.exp(-np.clip(odds, -30, 30))), np.ones(len(ballots), dtype=bool)
    return posterior


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Learn toxicity from documents (doc_id, text), few of which need ``labels`` (doc_id, toxic 0 or 1).

    The labels serve to mine the lexicon and vote along with it. The label model then
    judges a bounded sample of all documents, rated or not, and the classifier learns
    from its posteriors, but for unrated documents that leave it in doubt. Without any
    toxic label the model finds every text clean. Ties between words go to the smaller
    code; columns named score and predicted are replaced.
    """
    valid = labels.where(F.col("toxic").isin(0, 1))
    rated = rated_sample(docs, valid, "toxic", 2 * rows // 3, words_and_patterns)
    toxic = rated["rating"].to_numpy(dtype=float)
    if not toxic.sum():
        return OrdinalModel(np.empty(0, np.uint64), np.empty(0), np.array([5.0]))
    others = rated_sample(docs, docs.select("doc_id", F.lit(0).alias("any")), "any", rows - 2 * rows // 3, words_and_patterns)
    others = others[~others["doc_id"].isin(rated["doc_id"])]
    every = [*rated["codes"], *others["codes"]]
    documents = [codes[codes >= len(PATTERNS)] for codes in every]
    voters = np.concatenate([np.arange(len(PATTERNS), dtype=np.uint64), mine_lexicon(documents[:len(rated)], toxic)])
    ratings = np.concatenate([toxic, np.full(len(others), np.nan)])
    weights = rated["weight"].to_numpy()
    posterior = label_posteriors(votes(every, voters), ratings, prior=np.average(toxic, weights=weights))
    sure = np.flatnonzero((posterior < SURELY_CLEAN) | (posterior > SURELY_TOXIC) | ~np.isnan(ratings))
    model = fit_ordinal([documents[k] for k in sure], np.column_stack([1 - posterior, posterior])[sure])
    return with_grade_shares(model, documents[:len(rated)], np.column_stack([1 - toxic, toxic]), weights)


def score_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add ``score`` (0 to 1, toxic texts high) and ``predicted`` (1 from 0.5 on) to every row.

    Null and empty texts get the score of a text without a known word.
    """
    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.tails([model.margin(text_codes(t, letters_only=True)) for t in text])[:, 0])

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
