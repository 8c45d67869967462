"""Dropping single rows of a table whose ids may be null or repeated."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paybatch.llm.columns import free_name
from paybatch.session import scratch_dir


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key of its own for every row, and the key's column name.

    The keys depend on how the rows lie in partitions, so the table is written
    once and every later step reads the same keys.
    """
    key = free_name(docs, "_row")
    return _written(docs.withColumn(key, F.monotonically_increasing_id())), key


def keep_rows(keyed: DataFrame, key: str, kept: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose key is in ``kept``, without the key.

    The keys to drop are written first: where they are few, they are sent to
    the rows, and the texts need no shuffle.
    """
    dropped = _written(keyed.select(key).join(kept, key, "left_anti"))
    return keyed.join(dropped, key, "left_anti").drop(key)


def _written(table: DataFrame) -> DataFrame:
    path = scratch_dir(table.sparkSession, f"rows-{uuid.uuid4().hex}")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
