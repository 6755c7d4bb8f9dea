"""Near-duplicate texts by SimHash fingerprints, searched in BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubereport.llm.components import connected_components
from cubereport.llm.storage import stored

BITS = 64
HASH_SEED = 42
# Shingles hashed at a time, and fingerprints in one tree.
SLICE = 1 << 16
TREE_SIZE = 50_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as an unsigned 64-bit number.

    A bit is set if more than half of the shingles' hashes have it. Only A to Z
    are lower-cased and only ASCII white space separates words. A shorter text is
    one shingle; a null text or one without a word has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, shingles, SLICE):
        part = words[start:start + SLICE + shingle_words - 1]
        grams = map(b" ".join, zip(*(part[k:] for k in range(shingle_words)))) if shingles > 1 else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(HASH_SEED)), dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big")


class BKTree:
    """Fingerprints in a tree whose edges carry the Hamming distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        node = (value, {})
        if self.root is None:
            self.root = node
            return
        parent = self.root
        while distance := (parent[0] ^ value).bit_count():
            if distance not in parent[1]:
                parent[1][distance] = node
                return
            parent = parent[1][distance]

    def within(self, value: int, radius: int) -> list[int]:
        """All values at most ``radius`` away: only edges within the radius of the node's own distance can lead there."""
        found, ahead = [], [self.root] if self.root else []
        while ahead:
            other, children = ahead.pop()
            distance = (other ^ value).bit_count()
            if distance <= radius:
                found.append(other)
            for edge in range(max(1, distance - radius), distance + radius + 1):
                if edge in children:
                    ahead.append(children[edge])
        return found


def _tree_links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Search each shard's tree; of several links between the same connected values, one is enough."""
    shard, tree, leader = None, BKTree(), {}

    def lead(value: int) -> int:
        while leader.setdefault(value, value) != value:
            leader[value] = leader[leader[value]]
            value = leader[value]
        return value

    for batch in batches:
        links = []
        for *key, member, value in batch[["block", "bits", "part", "member", "fingerprint"]].itertuples(index=False):
            if key != shard:
                shard, tree, leader = key, BKTree(), {}
            unsigned = value & (1 << BITS) - 1
            for other in tree.within(unsigned, radius):
                a, b = lead(unsigned), lead(other)
                if a != b:
                    leader[a] = b
                    links.append((value, other - (other >> BITS - 1 << BITS)))
            if member:
                tree.add(unsigned)
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def fingerprint_links(prints: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links that connect all distinct fingerprints at most ``radius`` bits apart.

    Two such fingerprints agree in at least one of ``radius`` + 1 blocks of bits, so
    the fingerprints that share a block form a shard with a tree of its own, and
    each tree travels only to the rows that can match in it. A shard of more than
    ``tree_size`` fingerprints is split into several trees, and all of its rows
    search each of them.
    """
    edges = [BITS * k // (radius + 1) for k in range(radius + 2)]
    blocks = F.array(*[
        F.struct(F.lit(k).alias("block"),
                 F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << high - low) - 1 if high - low < 63 else -1).alias("bits"))
        for k, (low, high) in enumerate(zip(edges, edges[1:]))])
    keyed = prints.select("fingerprint").distinct().select("fingerprint", F.inline(blocks))
    large = (keyed.groupBy("block", "bits").count().where(F.col("count") > tree_size)
             .select("block", "bits", F.ceil(F.col("count") / tree_size).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    rows = (keyed.join(large, ["block", "bits"], "left")
            .select("block", "bits", "fingerprint", F.pmod(F.xxhash64("fingerprint"), parts).alias("home"),
                    F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
            .select("block", "bits", "part", (F.col("home") == F.col("part")).alias("member"), "fingerprint"))
    return (rows.repartition("block", "bits", "part")
            .sortWithinPartitions("block", "bits", "part", F.desc("member"), "fingerprint")
            .mapInPandas(lambda batches: _tree_links(batches, radius), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints are linked by small distances.

    Returns one row for each row of ``docs``: doc_id, fingerprint (16 hexadecimal
    digits) and component_id, the smallest doc_id that links can reach. Equal texts
    share a fingerprint and are searched once. Texts without a word have
    fingerprint 0 and are linked like all others. A null id names a group only if
    the group has no other. Two more columns tell rows and groups apart where ids
    repeat: text_hash and ``group``, a number that no other group has.
    """
    @F.pandas_udf("bigint")
    def print_of(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in text], dtype=np.uint64).view(np.int64))

    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), print_of("text").alias("fingerprint")), "fingerprints")
    groups = connected_components(fingerprint_links(prints, max_distance))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    rooted = (first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    least = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = rooted.join(least, "component").select("fingerprint", "component_id", F.col("component").alias("group"))
    return (prints.join(classes, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_hash", "group"))


def keep_one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One document of each group that ``near_duplicates`` found in ``docs``: the one that names it.

    Where several rows have that id, one with the smallest hash of its text stays.
    The rows that go are stored first: while their table is small, Spark broadcasts
    it and the texts need no shuffle.
    """
    names = F.col("doc_id").eqNullSafe(F.col("component_id"))
    several = stored(groups.where(names).groupBy("group").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_hash").alias("text_hash"), F.count("*").alias("rows")).where("rows > 1"), "repeated-ids")
    dropped = stored(groups.where(~names).select("doc_id", "text_hash").union(
        groups.where(names).join(several.select("group"), "group").select("doc_id", "text_hash")), "duplicates")
    rows = docs.withColumn("_text_hash", F.xxhash64("text"))

    def same_row(other: DataFrame) -> Column:
        return (rows["_text_hash"] == other["text_hash"]) & rows["doc_id"].eqNullSafe(other["doc_id"])

    single = rows.join(dropped, same_row(dropped), "left_anti")
    repeated = rows.join(several, same_row(several), "left_semi").dropDuplicates(["doc_id", "_text_hash"])
    return single.union(repeated).select(docs.columns)
