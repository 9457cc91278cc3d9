"""Document normalisation and helpers for processing text in Python tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitscope.operators.materialize import (
    broadcast_if_small,
    materialize_with_size,
    get_table_size,
)
from hitscope.sources.files import qualify_path, create_scratch_dir, write_bytes

# Target bytes of text per chunk, to keep intermediate arrays small. A single text is never split.
CHUNK_BYTES = 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``{name}.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row with the greatest ``text`` for each id.

    Only the ids are shuffled to detect duplicates. If there are none, the deduplication joins are skipped.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = materialize_with_size(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not get_table_size(duplicate_ids).rows:
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    rank = F.struct("text", F.to_json(F.struct("*")))
    deduped = docs.join(duplicate_ids, "doc_id", "semi").select(
        "doc_id", F.struct("*").alias("row"), rank.alias("rank")
    )
    deduped = (
        deduped.groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )
    return docs.join(duplicate_ids, "doc_id", "anti").unionByName(deduped)


def select_texts_by_unique_id(docs: DataFrame) -> DataFrame:
    """Return one ``doc_id`` and ``text`` per document, for operators that use the id as a key.

    Null texts become empty strings and rows with a null id are dropped. For duplicate ids, the greatest text is
    kept.
    """
    return deduplicate_by_id(select_texts(docs))


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, each with about ``CHUNK_BYTES`` of ``text``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: map(func, split_into_chunks(batches)), schema)


def split_into_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks. Only its last row can take a chunk's ``text`` over ``chunk_bytes``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        _, starts = np.unique(
            (np.cumsum(lengths) - lengths) // chunk_bytes, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


@cache
def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's tasks, whether or not it is installed on the executors."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = (
        f"{create_scratch_dir(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, path))
