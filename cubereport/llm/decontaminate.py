"""Find benchmark passages in training texts by spaced-seed hashing."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubereport.llm.storage import stored

# Each mask compares five words and ignores the positions marked 0, so that a
# passage with any one word in four replaced, or two in seven, still shares a seed.
MASKS = ("111011", "1101011", "11000111")
# Items of up to so many words have masks of their own, as MASKS miss some of their replaced words.
SHORT_ITEM_WORDS = 7
# Letters of scripts that put no space between words.
UNSPACED = (r"[\u0E00-\x{3FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsBopomofo}\p{IsYi}\p{IsThai}\p{IsLao}\p{IsKhmer}"
            r"\p{IsMyanmar}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}\p{IsTai_Viet}\p{IsJavanese}\p{IsBalinese}]]")
PASSAGE_WORDS = 13
LEAST_SHARE = 0.8
# Fewer words than this also occur by chance: they are reported, but cost no document unless they are all of it.
LEAST_REMOVED_WORDS = 5
# Seeds of one broadcast table, three numbers each: some 50 MB. A larger benchmark is searched in slices.
SEEDS_PER_SLICE = 1_000_000


def word_hashes(text: str | Column) -> Column:
    """Hashes of the words of a text: lower-cased runs of letters and digits; none for null.

    In scripts that put no space between words, every character is a word.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $0 ")
    words = F.split(spaced, r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _short_item_masks(items: DataFrame, least_share: float) -> list[str]:
    """For each length of short items: masks of the whole item without any words that may be replaced."""
    lengths = items.select(F.size("words")).where(F.size("words").between(1, SHORT_ITEM_WORDS)).distinct().collect()
    masks = []
    for (length,) in sorted(lengths):
        replaced = sum((length - k) / length >= least_share for k in range(1, length))
        masks += ["".join("0" if i in gone else "1" for i in range(length)) for gone in combinations(range(length), replaced)]
    return masks


def _repeats(reach: int) -> Column:
    """Whether the words around ``at``, ``reach`` each way, also stand around a place shortly before.

    That place is the first of those where the word at ``at`` occurs among the ``reach`` words before it.
    """
    at = F.col("at")
    position = F.array_position(F.slice("words", at - reach + 1, F.lit(reach)), F.get("words", at)).cast("int")
    place = at - reach + position - 1
    same = F.slice("words", place - reach + 1, F.lit(2 * reach)) == F.slice("words", at - reach + 1, F.lit(2 * reach))
    return F.when((at > 2 * reach) & (position > 0), same).otherwise(False)


def _seeds(words: DataFrame, masks: Sequence[str], reach: int) -> DataFrame:
    """A row for each mask and each position where it fits: ``at``, ``span`` and ``seed``, beside the columns of ``words``.

    Places whose surroundings are those of an earlier one are left out: they overlap
    with the same words. A word or line repeated all over a text thus costs no more
    than a few of its copies.
    """
    last = F.size("words") - min(map(len, masks))
    starts = F.when(last >= 0, F.sequence(F.lit(0), last))
    placed = words.select("*", F.explode(starts).alias("at")).where(~_repeats(reach))
    seeds = F.array(*[
        F.struct(F.lit(len(mask)).alias("span"),
                 F.when(F.size("words") - F.col("at") >= len(mask),
                        F.xxhash64(F.lit(int("1" + mask, 2)), *[F.get("words", F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"]))
                 .alias("seed"))
        for mask in masks])
    return placed.select("*", F.inline(seeds)).where("seed is not null")


def _item_seeds(items: DataFrame, short_masks: Sequence[str], reach: int) -> DataFrame:
    """The seeds of benchmark items; each of ``short_masks`` is for items of its own length only."""
    seeds = _seeds(items, MASKS, reach)
    return seeds.union(_seeds(items, short_masks, reach).where(F.col("span") == F.size("words"))) if short_masks else seeds


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, passage_words: int = PASSAGE_WORDS,
                       least_share: float = LEAST_SHARE) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    Where a document and an item share a seed, the words around it are compared
    one by one. They overlap if at least ``least_share`` of ``passage_words`` words
    (of the whole item, if it is shorter) agree in their places, whatever stands
    in the others. Returns one row for each document and item that overlap:
    doc_id, item_id, first_word (of the overlap in the document, counted from 0),
    share (the largest found), words (compared at once) and whole (whether the
    document has no more words). An item of one word overlaps wherever that word
    stands. Null and empty texts match nothing; repeated rows count once.
    """
    items = (benchmark.select("item_id", word_hashes("text").alias("words")).distinct()
             .withColumn("item_key", F.xxhash64("item_id", "words")))
    short_masks = _short_item_masks(items, least_share)
    reach = max(passage_words, *map(len, MASKS))
    slices = max(1, math.ceil(_item_seeds(items, short_masks, reach).count() / SEEDS_PER_SLICE))
    texts = docs.select("doc_id", word_hashes("text").alias("words"))
    near_from = F.greatest(F.lit(0), F.col("at") - passage_words)
    hits = None
    for k in range(slices):
        part = items.where(F.pmod("item_key", F.lit(slices)) == k)
        known = _item_seeds(part, short_masks, reach).select("item_key", F.col("at").alias("item_at"), "seed")
        found = _seeds(texts, [*MASKS, *short_masks], reach).join(F.broadcast(known), "seed").select(
            "doc_id", "item_key", "item_at", "span", F.size("words").alias("doc_words"), (F.col("at") - F.col("item_at")).alias("shift"), near_from.alias("near_from"),
            F.slice("words", near_from + 1, F.lit(2 * passage_words)).alias("near"))
        hits = found if hits is None else hits.union(found)

    # Every window of the item that holds the seed is compared, from the one that ends with it to the one that begins with it.
    length = F.least(F.lit(passage_words), F.size("item_words"))
    first = F.greatest(F.lit(0), F.least(F.col("item_at"), F.col("item_at") + F.col("span") - length))
    last = F.least(F.col("item_at"), F.size("item_words") - length)
    equal = F.transform(F.sequence(first, last + length - 1), lambda i: F.when(
        F.get("near", F.col("shift") + i - F.col("near_from")) == F.get("item_words", i), 1).otherwise(0))
    windows = (hits.join(items.select("item_key", "item_id", F.col("words").alias("item_words")), "item_key")
               .select("doc_id", "item_id", "doc_words", "shift", length.alias("length"), first.alias("first"), equal.alias("equal"),
                       F.explode(F.sequence(first, last)).alias("begin")))
    agreed = F.aggregate(F.slice("equal", F.col("begin") - F.col("first") + 1, F.col("length")), F.lit(0), lambda n, one: n + one)
    return (windows.select("doc_id", "item_id", (F.col("shift") + F.col("begin")).alias("first_word"), (agreed / F.col("length")).alias("share"),
                           F.col("length").alias("words"), (F.col("doc_words") <= F.col("length")).alias("whole"))
            .where(F.col("share") >= least_share)
            .groupBy("doc_id", "item_id").agg(F.greatest(F.lit(0), F.min("first_word")).alias("first_word"), F.max("share").alias("share"),
                                              F.max("words").alias("words"), F.bool_or("whole").alias("whole")))


def remove_contaminated(docs: DataFrame, overlaps: DataFrame, least_words: int = LEAST_REMOVED_WORDS) -> DataFrame:
    """The documents without any benchmark passage; those without an id stay.

    An overlap of fewer than ``least_words`` words removes a document only if that has no others.

    Rows that share an id count as one document. The ids that go are stored first:
    while their table is small, Spark broadcasts it and the texts need no shuffle.
    """
    leaked = stored(overlaps.where((F.col("words") >= least_words) | F.col("whole")).select("doc_id").distinct(), "leaked-ids")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
