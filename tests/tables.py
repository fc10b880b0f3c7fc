"""Write small made-up table folders for tests, with the declared schemas."""

from __future__ import annotations

from larder.sources.schemas import TABLES, schema


def write_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    for t in TABLES:
        spark.createDataFrame(rows.get(t, []), schema(t)).coalesce(1).write.parquet(f"{folder}/{t}.parquet")
    return folder
