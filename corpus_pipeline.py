"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory containing the labels and
the benchmark. All stages except the last return only the columns of ``documents``.

Every stage drops rows with a null ``doc_id`` and deduplicates by ``doc_id``, keeping the row whose text sorts last.
Null and empty texts pass all filters unchanged, other nulls are preserved, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitscope.llm.corpus import deduplicate_by_id, read_table
from hitscope.llm.decontamination import find_leaks
from hitscope.llm.jaccard_join import jaccard_join
from hitscope.llm.line_templates import drop_recurring_lines
from hitscope.llm.packing import pack_pieces
from hitscope.llm.queries import (
    TOXICITY_THRESHOLD,
    checksummed_pieces,
    train_toxicity_model,
)
from hitscope.llm.toxicity import drop_toxic
from hitscope.operators.joins import anti_join
from hitscope.operators.materialize import materialize, workspace

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return drop_toxic(
        _select_unique_documents(docs),
        train_toxicity_model(spark, sf_dir),
        TOXICITY_THRESHOLD,
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but their first document, and drop documents left blank as a result."""
    cleaned = drop_recurring_lines(docs.select(*DOCUMENT_COLUMNS))
    is_modified = F.size("dropped_lines") > 0
    cleaned = cleaned.withColumn(
        "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    )
    return cleaned.filter(~is_modified | F.col("text").rlike(r"\S")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    docs = _select_unique_documents(docs)
    return anti_join(
        docs, jaccard_join(docs).filter("doc_id <> component_id"), ["doc_id"]
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    docs = _select_unique_documents(docs)
    return anti_join(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")), ["doc_id"]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids`` and its position in a sequence of at most 1,024 tokens."""
    return pack_pieces(checksummed_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as persist_result:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))


def _select_unique_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
