"""Collocations against their SQL statement, on the smallest tables and on odd made-up texts."""

from __future__ import annotations

import os
import random

import duckdb
import pytest

from cubereport.llm import collocations, jobs
from frames import diff, duckdb_rows, spark_rows


@pytest.fixture(scope="module", autouse=True)
def workers_find_the_library(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


def by_statement(folder: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet/*.parquet')"
                if os.path.isdir(f"{folder}/documents.parquet") else
                f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    return duckdb_rows(con, jobs.collocations_sql())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_phrases_of_documents(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    assert diff(spark_rows(jobs.language_phrases(spark, folder)), by_statement(folder)) is None


def test_phrases_of_odd_texts(spark, scratch, monkeypatch):
    """Many ties, overlaps, repeated rows, a long text, and phrases that meet every kind of break and space."""
    rng = random.Random(4)
    words = [a + b for a in "bdkKÉ中" for b in ("a", "E", "o-", "(u)", "'")]
    gaps = [" "] * 12 + ["  ", "\t", " \t ", ", ", ".", "\n", "\r\n", "\x0b", "\x0c", "? ", " ", "\x1f"]
    texts = ["".join(rng.choice(words[:8 + 7 * (k % 4)]) + rng.choice(gaps) for _ in range(rng.randrange(400))) for k in range(120)]
    texts += [texts[0]] * 20 + [None, "", " . ", "ba ba ba " * 5000]
    rows = [(rng.choice(["xx", "yy", "und", None]), text, "mine", 1) for text in texts]
    monkeypatch.setattr(collocations, "SLICE_WORDS", 999)
    spark.createDataFrame(rows, "lang string, text string, rank string, a int").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    assert diff(spark_rows(jobs.language_phrases(spark, scratch)), by_statement(scratch)) is None


def test_limit_falls_until_enough_phrases_are_settled(spark):
    """Every good pair is part of a frequent triple, so the first limit leaves too few phrases."""
    triples = [f"a{k} b{k} c{k}. " * (10 + k) for k in range(60)]
    loose = [f"x{k} y{j}. " * (11 + k + j) for k in range(6) for j in range(6)]
    docs = spark.createDataFrame([("xx", "".join(triples + loose), 0)], "lang string, text string, n int")
    found = collocations.mine_phrases(docs, top=70).orderBy("rank").collect()
    assert [r.score for r in found[:60]] == [1_000_000] * 60
    assert {r.phrase for r in found[:60]} == {f"a{k} b{k} c{k}" for k in range(60)}
    assert len(found) == 70 and found[60].phrase.startswith("x")
    assert collocations.mine_phrases(docs.limit(0)).count() == 0


def test_triples_with_a_rare_pair_at_either_end_are_not_counted(spark, monkeypatch):
    """Texts are counted a few at a time here; the sums are those of all texts."""
    monkeypatch.setattr(collocations, "HELD_BYTES", 40)
    docs = spark.createDataFrame([("xx", "a b c d, A b c"), ("xx", "a b e. z b c"), ("yy", "a b c"), (None, "a b\na b c")] * 5, "lang string, text string")
    starts, ends = (collocations.phrase_marks(spark.createDataFrame([(pair,)], "phrase string")) for pair in ("a b", "b c"))
    found = collocations.count_phrases(docs, 3, starts, ends).collect()
    assert {tuple(r) for r in found} == {("xx", "a b c", 10), ("yy", "a b c", 5), ("und", "a b c", 5)}
