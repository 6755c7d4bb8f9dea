"""Collocations of each language, grown word by word from the most promising prefixes."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubereport.llm.storage import stored

# Bits that mark the phrases worth counting; some 16 MB, whatever the size of the corpus.
MARK_BITS = 1 << 27
# Bytes of texts that a task counts together, and how many of their words at most.
HELD_BYTES = 4_000_000
SLICE_WORDS = 1_000_000
# Bits for the number of a word in a slice; three such numbers fit in a long.
WORD_BITS = 21
# Stands between the pieces of a text; no word can hold it.
BREAK = b"."
BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", BREAK * 9)
EXACT = "decimal(18,0)"


def words_and_breaks(texts: list[bytes]) -> pa.Array:
    """The words of texts, A to Z in lower case, with a break wherever a phrase cannot go on."""
    spaced = BREAK.join(texts).lower().translate(BREAKS).replace(BREAK, b" . ")
    return pc.ascii_split_whitespace(pa.array([spaced], pa.large_binary()).cast(pa.large_string())).flatten()


def phrase_marks(phrases: DataFrame) -> bytes:
    """A set of phrases as a table of bits: all of them are in it, and few others."""
    mixed = F.aggregate(F.split("phrase", " "), F.lit(0).cast("bigint"), lambda before, word: before * 31 + F.crc32(word))
    place = F.pmod(mixed, F.lit(MARK_BITS)) + 1
    parts = (phrases.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    marks = bytearray(MARK_BITS // 8)
    for part, bits in parts.collect():
        marks[(part - 1) * len(bits):part * len(bits)] = bits
    return bytes(marks)


def _marked(marks: bytes, hashes: list[np.ndarray]) -> np.ndarray:
    """Which phrases are among ``marks``, given the hashes of their first words, of their second words and so on."""
    place = hashes[0]
    for following in hashes[1:]:
        place = place * 31 + following
    place = place % MARK_BITS
    return (np.frombuffer(marks, np.uint8)[place >> 3] >> (place & 7) & 1).astype(bool)


def count_phrases(docs: DataFrame, size: int, starts: bytes = b"", ends: bytes = b"") -> DataFrame:
    """How often each phrase of ``size`` words occurs in each lang: lang, phrase, a.

    With marks, only phrases are counted that are among ``starts`` without their last
    word and among ``ends`` without their first one (and a few others). Both are given or none.
    """
    shared = docs.sparkSession.sparkContext.broadcast((starts, ends))

    def counts(lang: str, words: pa.Array) -> pa.RecordBatch:
        coded = words.dictionary_encode()
        names, codes = coded.dictionary.cast(pa.string()), coded.indices.to_numpy()
        is_word = pc.invert(pc.is_in(names, pa.array(["", BREAK.decode()]))).to_numpy(zero_copy_only=False)
        phrase = [codes[k:len(codes) - size + 1 + k] for k in range(size)]
        kept = np.logical_and.reduce([is_word[word] for word in phrase])
        phrase = [word[kept] for word in phrase]
        if any(shared.value):
            hashes = np.fromiter(map(zlib.crc32, names.cast(pa.binary()).to_numpy(zero_copy_only=False)), np.int64, len(names))
            for marks, part in zip(shared.value, (slice(0, -1), slice(1, None))):
                kept = _marked(marks, [hashes[word] for word in phrase[part]])
                phrase = [word[kept] for word in phrase]
        keys = np.zeros(len(phrase[0]), np.int64)
        for word in phrase:
            keys = keys << WORD_BITS | word
        keys, n = np.unique(keys, return_counts=True)
        parts = [names.take(pa.array(keys >> WORD_BITS * k & (1 << WORD_BITS) - 1)) for k in reversed(range(size))]
        return pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(n)), pc.binary_join_element_wise(*parts, " "),
                                           pa.array(n, pa.int64())], ["lang", "phrase", "a"])

    def rows(held: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, texts in held.items():
            words = words_and_breaks(texts)
            for start in range(0, len(words) - size + 1, SLICE_WORDS):
                yield counts(lang, words.slice(start, SLICE_WORDS + size - 1))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                held[lang].append(text.as_py() or b"")
                n += len(held[lang][-1])
                if n > HELD_BYTES:
                    yield from rows(held)
                    held, n = defaultdict(list), 0
        yield from rows(held)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(counted, "lang string, phrase string, a bigint").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def cut_score(a: str = "a", left: str = "l", right: str = "r") -> Column:
    """a² / (l r) in whole millionths; exact, as decimals hold the products."""
    a, left, right = (f"cast({c} as {EXACT})" for c in (a, left, right))
    return F.expr(f"({a} * {a} * 1000000BD) div ({left} * {right})")


def _named(counts: DataFrame, part: str, count: str) -> DataFrame:
    return counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(count))


def _scored_pairs(words: DataFrame, pairs: DataFrame) -> DataFrame:
    halves = pairs.withColumns({"first": F.substring_index("phrase", " ", 1), "last": F.substring_index("phrase", " ", -1)})
    return (halves.join(_named(words, "first", "l"), ["lang", "first"]).join(_named(words, "last", "r"), ["lang", "last"])
            .withColumn("score", cut_score()))


def _scored_triples(words: DataFrame, pairs: DataFrame, triples: DataFrame) -> DataFrame:
    parts = triples.withColumns({
        "first": F.substring_index("phrase", " ", 1), "rest": F.substring_index("phrase", " ", -2),
        "start": F.substring_index("phrase", " ", 2), "last": F.substring_index("phrase", " ", -1)})
    counted = (parts.join(_named(words, "first", "l1"), ["lang", "first"]).join(_named(pairs, "rest", "r1"), ["lang", "rest"])
               .join(_named(pairs, "start", "l2"), ["lang", "start"]).join(_named(words, "last", "r2"), ["lang", "last"]))
    cuts = [F.struct(cut_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"),
                     F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    return counted.select("lang", "phrase", "a", F.inline(F.array(F.least(*cuts)))).drop("k")


def mine_phrases(docs: DataFrame, top: int = 2000, least_count: int = 10, covering_percent: int = 50) -> DataFrame:
    """The ``top`` collocations of two or three words in each lang of documents (lang, text).

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r``
    times, where a² / (l r) is smallest; this, in whole millionths, is its score.
    Phrases need ``least_count`` occurrences. A pair counts as part of a longer
    phrase, and is left out, if that one has ``covering_percent`` or more of its
    occurrences. Words are separated by spaces and tabs; phrases do not reach over
    punctuation marks or line ends. Returns lang, rank, phrase, a, l, r, n (all
    words of the lang) and score; ties go to the larger ``a``, then in byte order.
    Null and empty texts have no words, and a null lang is ``und``. Repeated rows
    count each time. An empty table has no phrases.

    No phrase that starts with a pair can score more than the pair's count divided
    by that of its first word. So pairs are extended best first: in each round
    those that could bear on a score above the present limit, which falls until
    every lang has ``top`` phrases that nothing uncounted can change.
    """
    docs = docs.select("lang", "text")
    all_words = stored(count_phrases(docs, 1), "words")
    words = all_words.where(F.col("a") >= least_count)
    frequent = phrase_marks(words)
    pairs = stored(_scored_pairs(words, count_phrases(docs, 2, frequent, frequent).where(F.col("a") >= least_count)), "pairs")
    endings = phrase_marks(pairs)

    best_next = pairs.groupBy("lang", F.col("first").alias("last")).agg(F.max("score").alias("next"))
    bound = F.expr("(a * 1000000BD) div l")
    prefixes = stored(pairs.join(best_next, ["lang", "last"], "left")
                      .select("lang", "phrase", F.greatest("score", "next", bound).alias("reach")), "prefixes")
    triples, limits, depth = None, None, 2 * top
    while True:
        ranked = pairs.select("lang", "score", F.expr("row_number() over (partition by lang order by score desc)").alias("place"))
        floor = (ranked.where(F.col("place") <= depth).groupBy("lang")
                 .agg(F.when(F.count("*") == depth, F.min("score")).otherwise(0).alias("floor")))
        open_langs = floor if limits is None else floor.join(limits.where("not settled").select("lang", F.col("floor").alias("above")), "lang")
        above = F.lit(None).cast("bigint") if limits is None else F.col("above")
        open_langs = stored(open_langs.select("lang", "floor", above.alias("above")), "limits")
        frontier = prefixes.join(open_langs, "lang").where((F.col("reach") >= F.col("floor")) & F.coalesce(F.col("reach") < F.col("above"), F.lit(True)))
        texts = docs.join(open_langs.select(F.col("lang").alias("open")), F.coalesce("lang", F.lit("und")) == F.col("open"), "left_semi")
        grown = count_phrases(texts, 3, phrase_marks(frontier), endings).where(F.col("a") >= least_count)
        exact = grown.join(frontier.select("lang", F.col("phrase").alias("start")),
                           (grown["lang"] == frontier["lang"]) & (F.substring_index(grown["phrase"], " ", 2) == F.col("start")), "left_semi")
        found = stored(_scored_triples(words, pairs, exact), "triples")
        triples = found if triples is None else triples.union(found)

        parts = F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
        longest = triples.select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
        free = pairs.join(longest, ["lang", "phrase"], "left").where(
            F.coalesce(100 * F.col("longer") < covering_percent * F.col("a"), F.lit(True)))
        columns = ["lang", "phrase", "a", "l", "r", "score"]
        now = open_langs.select("lang", "floor")
        floors = now if limits is None else now.union(limits.where("settled").select("lang", "floor"))
        settled = stored(free.select(columns).union(triples.select(columns)).join(floors, "lang").where("score >= floor"), "phrases")
        limits = stored(floors.join(settled.groupBy("lang").count(), "lang", "left").select(
            "lang", "floor", ((F.col("floor") == 0) | (F.coalesce("count", F.lit(0)) >= top)).alias("settled")), "settled")
        if not limits.where("not settled").head(1):
            break
        depth *= 4

    n = all_words.groupBy("lang").agg(F.sum("a").alias("n"))
    rank = F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)")
    return (settled.withColumn("rank", rank).where(F.col("rank") <= top).join(n, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
