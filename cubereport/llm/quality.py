"""Text quality as an ordinal regression on graded ratings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubereport.llm.sampling import hashed_sample
from cubereport.llm.storage import stored
from cubereport.llm.text_model import OrdinalModel, fit_ordinal, text_codes, with_grade_shares

# Rated documents to learn from: enough for a few thousand frequent words.
SAMPLE_ROWS = 8_000
# Codes of all of them, 80 MB, which fit in one place with the model.
SAMPLE_CODES = 10_000_000


def rated_sample(docs: DataFrame, ratings: DataFrame, column: str, rows: int = SAMPLE_ROWS,
                 features: Callable[[str | None], np.ndarray] = text_codes, most_codes: int = SAMPLE_CODES) -> pd.DataFrame:
    """At most ``rows`` rated documents, chosen by a hash of their id, as hashed codes.

    Rare ratings are drawn more densely; ``weight`` says how many ratings a row stands for.
    Texts count whole: where they are so long that they have over ``most_codes`` codes
    together, fewer of them are drawn, but one at least.
    """
    chosen = hashed_sample(ratings.select("doc_id", F.col(column).alias("rating")).dropna(), "doc_id", rows, by="rating")

    @F.pandas_udf("array<bigint>")
    def codes(text: pd.Series) -> pd.Series:
        return pd.Series([features(t).view(np.int64) for t in text], dtype=object)

    found = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .select("doc_id", codes("text").alias("codes"), "rating", "weight"), "rated-sample")
    drawn, volume = found.agg(F.count("*"), F.sum(F.size("codes"))).first()
    while drawn > 1 and volume > most_codes:
        fewer = max(1, int(0.9 * drawn * most_codes / volume))
        # Hashed anew: the ids at hand are those with small hashes.
        again = found.select("doc_id", "codes", "rating", F.col("weight").alias("stood_for"), F.xxhash64(F.hash("doc_id"), F.lit(fewer)).alias("place"))
        found = stored(hashed_sample(again, "place", fewer, by="rating")
                       .select("doc_id", "codes", "rating", (F.col("weight") * F.col("stood_for")).alias("weight")), "rated-sample")
        drawn, volume = found.agg(F.count("*"), F.sum(F.size("codes"))).first()
    rows = found.toArrow().combine_chunks()
    lists = rows["codes"].combine_chunks()
    ends = lists.offsets.to_numpy()
    codes_of = np.split(lists.values.to_numpy()[:ends[-1]].view(np.uint64), ends[1:-1]) if len(rows) else []
    sample = rows.select(["doc_id", "rating", "weight"]).to_pandas()
    sample["codes"] = pd.Series(codes_of, dtype=object)
    return sample.sort_values(["doc_id", "rating"], ignore_index=True)


def fit_quality(docs: DataFrame, ratings: DataFrame, n_grades: int, rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Learn the grades 0 to ``n_grades`` - 1 of ``ratings`` (doc_id, grade) from texts.

    Ratings that are null, out of range or without a document are left out. If
    none remains, all grades are equally likely for every text.
    """
    valid = ratings.where(F.col("grade").between(0, n_grades - 1))
    sample = rated_sample(docs, valid, "grade", rows)
    documents, grades = list(sample["codes"]), np.eye(n_grades)[sample["rating"].astype(int)]
    return with_grade_shares(fit_ordinal(documents, grades), documents, grades, sample["weight"].to_numpy())


def grade_texts(docs: DataFrame, model: OrdinalModel, least_grade: int = 1, least_tail: float = 0.5) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``selected`` to every row.

    The tail probability is that of at least ``least_grade``; rows with at least
    ``least_tail`` are selected. Null and empty texts have no word, so they get
    what the thresholds alone say. Columns of those names are replaced.
    """
    @F.pandas_udf("expected_grade double, tail_probability double")
    def graded(text: pd.Series) -> pd.DataFrame:
        tails = model.tails([model.margin(text_codes(t)) for t in text])
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "tail_probability": tails[:, least_grade - 1]})

    return (docs.withColumn("_graded", graded("text"))
            .withColumns({c: F.col(f"_graded.{c}") for c in ("expected_grade", "tail_probability")})
            .withColumn("selected", F.col("tail_probability") >= least_tail)
            .drop("_graded"))
