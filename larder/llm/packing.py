"""Batches of documents of like length, padded as little as possible."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.tokens import ByteLevelEncoder, read_tokenizer
from larder.sources.staging import staged

SLICE = 256  # documents encoded at a time
PART_ROWS = 100_000  # rows of a bucket numbered by one task


def token_lengths(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, n_tokens) of every row, encoded with a byte-level BPE file; a null text has none."""
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(spec.value)
        for batch in batches:
            lengths: list[int] = []
            for at in range(0, batch.num_rows, SLICE):
                lengths += map(len, encoder.encode(batch[1].slice(at, SLICE).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(lengths, pa.int64())], [id_col, "n_tokens"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(count, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, n_tokens bigint")


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` padded lengths that waste the fewest tokens for this histogram.

    ``lengths`` ascend. Exact dynamic programme: the best split of the first j
    lengths into b buckets extends the best split of some first i of them into
    b - 1 by one bucket that pads lengths i to j - 1 up to the longest of them.
    """
    n = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    best = np.full(n + 1, np.inf)
    best[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        # Padded size in place of padding: they differ by the tokens themselves, which no split changes.
        cost = best[None, :n] + lengths[:, None] * (rows[1:, None] - rows[None, :n])
        cost[np.arange(n)[None, :] > np.arange(n)[:, None]] = np.inf
        cut = cost.argmin(axis=1)
        best = np.concatenate([[np.inf], cost[np.arange(n), cut]])
        cuts.append(cut)
    out, end = [], n
    for cut in reversed(cuts):
        if not end:
            break
        out.append(int(lengths[end - 1]))
        end = int(cut[end - 1])
    return out[::-1]


def pack(lengths: DataFrame, id_col: str = "doc_id", max_length: int = 2048, batch_tokens: int = 65_536, buckets: int = 12) -> DataFrame:
    """Assign every document to length-bucketed batches of at most ``batch_tokens`` padded tokens.

    ``lengths`` holds ``id_col`` and n_tokens. Documents longer than
    ``max_length`` are cut into segments of that length and a rest, so that no
    token is lost; documents without tokens have nothing to train on and get
    one row without bucket and batch. The histogram of segment lengths, at most
    ``max_length`` rows, decides the buckets; in each bucket batches are filled
    up in turn. Rows with equal ids are packed as separate documents.

    Returns ``id_col``, segment (from 0), start (its first token), n_tokens,
    bucket_length (what the segment is padded to) and batch_id.
    """
    if batch_tokens < max_length:
        raise ValueError("a batch must hold at least one segment of max_length tokens")
    segments = staged(
        lengths.select(id_col, F.col("n_tokens").alias("_all"))
        .select(id_col, "_all", F.explode(F.sequence(F.lit(0), F.greatest((F.col("_all") - 1) / max_length, F.lit(0)).cast("int"))).alias("segment"))
        .select(
            id_col,
            "segment",
            (F.col("segment").cast("bigint") * max_length).alias("start"),
            F.least(F.col("_all") - F.col("segment").cast("bigint") * max_length, F.lit(max_length)).cast("int").alias("n_tokens"),
        ),
        "segments",
    )
    histogram = segments.where("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").collect()
    if not histogram:
        return segments.select("*", F.lit(None).cast("int").alias("bucket_length"), F.lit(None).cast("bigint").alias("batch_id"))
    sizes, counts = (np.array(x, np.int64) for x in zip(*histogram))
    tops = np.array(bucket_lengths(sizes, counts, buckets))
    filled = np.bincount(np.searchsorted(tops, sizes), counts, len(tops)).astype(np.int64)
    per_batch = batch_tokens // tops
    first_batch = np.concatenate([[0], np.cumsum(-(-filled // per_batch))[:-1]])

    def of_bucket(values) -> F.Column:
        """The value of the bucket that n_tokens falls into."""
        chosen = F.when(F.col("n_tokens") <= 0, None)
        for top, value in zip(tops.tolist(), values):
            chosen = chosen.when(F.col("n_tokens") <= top, value)
        return chosen

    # Rows of a bucket are dealt to as many parts as it needs; counts of parts give each its first place.
    part = F.pmod(F.xxhash64(id_col, "segment"), of_bucket([F.lit(int(-(-n // PART_ROWS))) for n in filled]))
    placed = segments.withColumn("bucket_length", of_bucket([F.lit(int(t)) for t in tops]).cast("int")).withColumn("_part", F.coalesce(part, F.pmod(F.xxhash64(id_col), F.lit(1024))))
    held = placed.groupBy("bucket_length", "_part").agg(F.count(F.lit(1)).alias("_held"))
    before = Window.partitionBy("bucket_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select(F.col("bucket_length").alias("_b"), F.col("_part").alias("_p"), F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_offset") + F.row_number().over(Window.partitionBy("bucket_length", "_part").orderBy(id_col, "segment")) - 1
    batch = of_bucket([F.lit(int(f)) for f in first_batch]) + F.floor(place / of_bucket([F.lit(int(k)) for k in per_batch]))
    return placed.join(offsets, F.col("bucket_length").eqNullSafe(F.col("_b")) & (F.col("_part") == F.col("_p"))).select(
        id_col, "segment", "start", "n_tokens", "bucket_length", batch.cast("bigint").alias("batch_id")
    )
