"""Deal documents into shards in a uniformly random order, whatever their number."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text bytes of a bucket, which one task shuffles in memory.
BUCKET_BYTES = 48 << 20
ROW_BYTES = 16


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write ``docs`` (doc_id, text and others) to ``path``, a folder for each shard.

    The first pass scatters the rows into buckets by a seeded hash of id and text; the
    second one shuffles each bucket in memory (Fisher-Yates). The buckets, one after
    the other, form the order that is cut into shards, whose row counts differ by
    one at most. Every bucket has a task of its own, so tasks stay alike at any size. ``slot`` numbers the rows of a shard from 0. Rows that repeat an id,
    or have none, spread over the buckets by their texts. The same rows and seed give the same shards on any cluster. An empty
    table writes no shard. Columns named shard and slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    volume, total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES), F.count("*")).first()
    buckets = max(1, math.ceil((volume or 0) / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).cast("int")
    sizes = docs.groupBy(bucket.alias("_bucket")).count()
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))

    def shuffle(table: pa.Table) -> pa.Table:
        # Rows arrive in any order; sorting them first makes a repeated task give the same result.
        table = table.take(pa.compute.sort_indices(table, [("doc_id", "ascending"), ("_content", "ascending")]))
        number, start = table["_bucket"][0].as_py(), table["_start"][0].as_py()
        order = np.random.default_rng([seed, number]).permutation(len(table))
        place = start + np.arange(len(table))
        shard = ((place + 1) * shards - 1) // total
        slot = place - shard * total // shards
        return (table.take(pa.array(order)).drop_columns(["_bucket", "_start", "_content"])
                .append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(slot, pa.int64())))

    schema = T.StructType([*docs.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    scattered = docs.withColumns({"_bucket": bucket, "_content": F.xxhash64("text")}).join(F.broadcast(starts), "_bucket")
    (scattered.repartitionById(buckets, "_bucket").groupBy("_bucket").applyInArrow(shuffle, schema)
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
