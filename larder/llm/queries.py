"""The jobs over a folder of corpus tables: (spark, folder) to a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.main_text import extract_main_text
from larder.llm.near_text import near_duplicates
from larder.llm.near_vectors import near_vectors
from larder.llm.packing import pack, token_lengths
from larder.llm.quality_model import fit, held_out, score
from larder.llm.quality_rules import judge, measure
from larder.llm.sharding import build_directory, write_shards
from larder.llm.token_files import read_token_files, write_token_files
from larder.llm import toxicity
from larder.llm.vector_clusters import cluster_vectors
from larder.llm.vector_codes import compress
from larder.llm.word_table import decode, encode_documents
from larder.sources.staging import staging_path

BYTE_LEVEL_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
SHARD_BYTES = 32 << 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in length-bucketed training batches: see ``packing.pack``."""
    return pack(token_lengths(_table(spark, folder, "documents"), tokenizer_path(BYTE_LEVEL_BPE)))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list them as read back: doc_id, start, n_tokens, ids_crc32."""
    files = write_token_files(_table(spark, folder, "documents"), tokenizer_path(BYTE_LEVEL_BPE))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component and shingle count of every document: see ``near_text.near_duplicates``."""
    return near_duplicates(_table(spark, folder, "documents"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document: see ``quality_rules.judge``."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return judge(measure(docs).drop("text"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document: doc_id, held_out, score and predicted (1 from a score of 0.5 on)."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score(docs, fit(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link count and component of every vector: see ``near_vectors.near_vectors``."""
    return near_vectors(_table(spark, folder, "embeddings"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shards of at most 32 MiB of text and list them as read back: doc_id, n_bytes, shard, shard_bytes.

    See ``sharding.build_directory`` for the texts that may exceed the limit.
    """
    docs = _table(spark, folder, "documents")
    path = staging_path(spark, "document-shards")
    write_shards(docs, build_directory(docs, SHARD_BYTES), path)
    stored = spark.read.schema(docs.select("doc_id", "text").withColumn("shard", F.lit("")).schema).parquet(path)
    rows = stored.select("doc_id", F.octet_length("text").alias("n_bytes"), "shard")
    sizes = rows.groupBy("shard").agg(F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("shard_bytes"))
    return rows.join(sizes, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes")


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars; see ``main_text.extract_main_text``."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents by their distinct words and decode them again: token counts and digests of ids and text."""
    tokenizer = tokenizer_path(WORD_BPE)
    encoded = encode_documents(_table(spark, folder, "documents"), tokenizer)
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("tokens"), tokenizer).cast("binary"), 256).alias("decoded_sha256"),
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Learned toxicity of every document: doc_id, held_out, score and predicted (1 from a score of 0.7 on)."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity.fit(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector with its error, the errors summed by label, and a digest of the codebooks.

    See ``vector_codes.compress``. A code holds two hexadecimal digits for each part of the vector.
    """
    coded, books = compress(_table(spark, folder, "embeddings"), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return (
        coded.withColumnRenamed("label", "_label")
        .join(by_label, F.col("_label").eqNullSafe(F.col("label")))
        .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
    )


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector with its squared distance, their sums by cluster and in all, and a digest of the centroid.

    See ``vector_clusters.cluster_vectors``.
    """
    assigned, centroids = cluster_vectors(_table(spark, folder, "embeddings"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = sums.agg(F.sum("cluster_inertia").alias("inertia"))
    # One row per centroid.
    return assigned.join(F.broadcast(sums.crossJoin(whole).join(named, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
