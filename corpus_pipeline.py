"""From raw documents to training batches: classify, filter by rules, remove near duplicates, pack.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the next one's ``docs``. All but the last return
the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import quality_model, quality_rules
from larder.llm.near_text import near_duplicates
from larder.llm.packing import pack, token_lengths
from larder.llm.queries import BYTE_LEVEL_BPE, tokenizer_path
from larder.sources.staging import staged


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    quality = _unused(docs, "quality")
    scored = quality_model.score(docs, quality_model.fit(docs, labels), name=quality)
    return scored.where(F.col(quality) >= 0.5).select(*docs.columns)


def keep_regular_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    # The rules add columns, so the documents' own ones go by numbers meanwhile.
    held = {c: c if c in ("text", "lang", "source") else f"own {i}" for i, c in enumerate(docs.columns)}
    judged = quality_rules.judge(quality_rules.measure(docs.toDF(*held.values())))
    return judged.where("kept").select(*[F.col(f"`{name}`").alias(c) for c, name in held.items()])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the smallest id, or any if none has an id.

    Rows are told apart by a key of their own, as ids may be missing or repeated.
    """
    row = _unused(docs, "row")
    keyed = staged(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")
    groups = staged(near_duplicates(keyed, row).select(row, "component_id"), "near-duplicates")
    members = groups.join(keyed.select(row, "doc_id"), row)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("place")))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(F.col("first.place").alias(row))
    dropped = staged(groups.select(row).join(kept, row, "left_anti"), "dropped-rows")
    return keyed.join(dropped, row, "left_anti").select(*docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign the remaining documents to batches of like length."""
    return pack(token_lengths(docs, tokenizer_path(BYTE_LEVEL_BPE)))


STAGES = [
    ("quality classifier", keep_good_text),
    ("quality rules", keep_regular_text),
    ("near duplicates", keep_one_of_each),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
