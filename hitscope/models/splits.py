"""Train/test splits, recorded in a ``side`` column. Both methods are independent of partitioning and row order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAIN_PERCENT = 80
SEED = 42

_COPIES_PER_RUN = 10_000


def split_by_track(rows: DataFrame, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Split by a hash of ``track_id``, so that no track is in both sets or is reassigned when other rows change.

    ``split_bucket`` is the first seven hexadecimal digits of the id's MD5, modulo 100, which any tool can reproduce.
    Rows with a null id go to the training set.
    """
    bucket = F.conv(F.substring(F.md5("track_id"), 1, 7), 16, 10).cast("int") % 100
    side = F.when(F.col("split_bucket") >= train_percent, "test").otherwise("train")
    return rows.withColumn("split_bucket", bucket).withColumn("side", side)


def random_split(
    rows: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Assign each row to the training or test set independently, including exact duplicates.

    ``DataFrame.randomSplit`` samples by position, so its result depends on the file layout and the cluster size. This
    function instead hashes the seed, the row's values and the row's number among its duplicates.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *rows.columns, "_copy"), F.lit(100))
    side = F.when(bucket < train_percent, "train").otherwise("test")
    return _number_duplicates(rows).select(*rows.columns, side.alias("side"))


def get_train_test(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of a split."""
    return rows.filter(F.col("side") == "train"), rows.filter(F.col("side") == "test")


def compute_leakage(split_df: DataFrame) -> DataFrame:
    """Count test rows per genre whose track is also in the training set. Such rows inflate an overfit model's score."""
    is_test = F.col("side") == "test"
    is_leaked = F.col("track_id").isNotNull() & F.bool_or("trains").over(
        Window.partitionBy("track_id")
    )
    return (
        split_df.groupBy("track_id", "genre")
        .agg(F.count_if(is_test).alias("tests"), F.bool_or(~is_test).alias("trains"))
        .withColumn("leaked", F.when(is_leaked, F.col("tests")).otherwise(0))
        .groupBy("genre")
        .agg(F.sum("tests").alias("test_rows"), F.sum("leaked").alias("leaked_rows"))
        .withColumn("leaked_share", F.try_divide("leaked_rows", "test_rows"))
    )


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Number identical rows from 1 in ``_copy``, by counting them and exploding a sequence of that length.

    Large counts are first split into chunks and spread across tasks; a window would number them in a single task.
    """
    duplicate_count = F.col("_copies")
    start = F.col("_start")
    counts_df = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    small_groups = counts_df.filter(duplicate_count <= _COPIES_PER_RUN).withColumn(
        "_start", F.lit(1).cast("bigint")
    )
    large_groups = (
        counts_df.filter(duplicate_count > _COPIES_PER_RUN)
        .withColumn(
            "_start",
            F.explode(F.sequence(F.lit(1), duplicate_count, F.lit(_COPIES_PER_RUN))),
        )
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *rows.columns, "_start"
        )
    )
    row_numbers = F.sequence(
        start, F.least(duplicate_count, start + _COPIES_PER_RUN - 1)
    )
    return small_groups.unionByName(large_groups).withColumn(
        "_copy", F.explode(row_numbers)
    )
