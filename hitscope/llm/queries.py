"""Queries that run the operators with production settings, given a Spark session and a data directory.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitscope.llm.corpus import read_table
from hitscope.llm.decontamination import find_leaks
from hitscope.llm.exact_dedup import exact_duplicates
from hitscope.llm.jaccard_join import jaccard_join
from hitscope.llm.line_templates import drop_recurring_lines
from hitscope.llm.packing import tokenize_and_split, pack_pieces
from hitscope.llm.quality import score_quality, train_quality_model
from hitscope.llm.toxicity import ToxicityModel, tag_toxicity, train_from_documents

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
END_OF_DOCUMENT_ID = 2

# DuckDB SQL equivalent of ``exact_copies``.
EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good. Labels of the 20% ``held_out`` split are not used in training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, _read_training_labels(spark, data_dir, "quality"))
    return _with_prediction(score_quality(docs, model), QUALITY_THRESHOLD)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs and already appeared in an earlier document."""
    return drop_recurring_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose five-word shingles have at least 80% Jaccard similarity."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    groups = exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the placement of each piece."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and locate toxicity in each document. Labels of the 20% ``held_out`` split are not used in training."""
    docs = read_table(spark, data_dir, "documents")
    return _with_prediction(
        tag_toxicity(docs, train_toxicity_model(spark, data_dir)), TOXICITY_THRESHOLD
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ``contaminated`` flag and the matching benchmark items, including variants, for each distinct id."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leak_list = F.sort_array(
        F.collect_list(F.struct(*leaks.drop("doc_id").columns))
    ).alias("leaks")
    leaks_by_doc = (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(leaks.groupBy("doc_id").agg(leak_list), "doc_id", "left")
    )
    return leaks_by_doc.select(
        "doc_id",
        F.isnotnull("leaks").alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity tagger on the labelled documents in ``data_dir``, excluding the held-out split."""
    return train_from_documents(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "toxic"),
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents, replacing each piece's token ids with their checksum."""
    return pack_pieces(checksummed_pieces(docs).drop("ids"))


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces, each with its token ``ids`` and their CRC32 checksum."""
    return tokenize_and_split(docs, END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    detail_cols = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, *detail_cols
    )
