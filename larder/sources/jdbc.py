"""Parallel reads of the operational tables from a relational database over JDBC.

Each table is split into ``partitions`` ranges of its integral key, read by
as many tasks at once, and conformed to the declared schema: columns in
declared order and types, database timestamps as ``timestamp_ntz``, and the
order's payment record rebuilt from flat ``payment_*`` columns when the
database keeps it that way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.sources.schemas import KEYS, schema


def _pick(columns: dict[str, str], name: str) -> str | None:
    return columns.get(name.lower())


def conform(df: DataFrame, name: str) -> DataFrame:
    """``df`` with exactly the declared columns of table ``name``, cast to their declared types.

    Column names are matched case-insensitively (databases often upper-case
    them); a missing column is an error, never silently NULL.
    """
    have = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for field in schema(name).fields:
        if isinstance(field.dataType, StructType):
            parts = []
            for sub in field.dataType.fields:
                src = _pick(have, f"{field.name}_{sub.name}")
                if src is None:
                    raise ValueError(f"{name}: no column for {field.name}.{sub.name}")
                parts.append(F.col(src).cast(sub.dataType).alias(sub.name))
            # the record exists when any of its columns holds a value
            present = F.greatest(*[p.isNotNull() for p in parts])
            cols.append(F.when(present, F.struct(*parts)).alias(field.name))
            continue
        src = _pick(have, field.name)
        if src is None:
            raise ValueError(f"{name}: no column {field.name}")
        cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest key, asked of the database itself (one row comes back)."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    return int(row[0] or 0), int(row[1] or 0)


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    partitions: int,
    db_table: str | None = None,
    properties: dict | None = None,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read table ``name`` in ``partitions`` parallel key ranges and conform it to the declared schema.

    Rows outside the bounds are still read (the first and last ranges are
    open-ended), so stale bounds cost balance, never rows.
    """
    table = db_table or name
    key = KEYS[name]
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    lo, hi = bounds or key_bounds(spark, url, table, key, props)
    df = spark.read.jdbc(
        url, table, column=key, lowerBound=lo, upperBound=max(hi, lo + 1), numPartitions=partitions, properties=props
    )
    return conform(df, name)
