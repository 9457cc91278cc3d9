"""Feature vectors for recordings: ten numeric features followed by a one-hot vector per categorical column.

Category values are indexed from 0 by descending frequency in the training data. The next index is reserved for unseen
and null values, so each one-hot vector has one more slot than the column has known values.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitscope.models.rows import MEASURES, with_duration_seconds
from hitscope.operators.joins import lookup_join
from hitscope.operators.materialize import materialize_with_size, create_local_df
from hitscope.operators.ranking import number_summary_rows
from hitscope.operators.summaries import aggregate_per_measure
from hitscope.schema import CATEGORICAL_COLUMNS

# Feature name prefix for each categorical column.
PREFIXES = {"key": "key", "mode": "mode", "time_signature": "ts"}
_INDEX_COLUMNS = [f"{prefix}_idx" for prefix in PREFIXES.values()]
_ONE_HOT_COLUMNS = [f"{prefix}_ohe" for prefix in PREFIXES.values()]

# Cardinality limit: every category value is stored in the model and takes a vector slot. Real data has a few dozen.
MAX_CATEGORY_VALUES = 100_000


def fit_encoder(
    rows: DataFrame, standardize: bool = False, max_category_values: int | None = None
) -> PipelineModel:
    """Fit a pipeline that encodes model rows as ``raw_features`` and optionally standardizes them into ``features``.

    The fitted encoder stores every category value; none are dropped. Raises ``ValueError`` if there are more than
    ``max_category_values``, which defaults to ``MAX_CATEGORY_VALUES``.
    """
    stages = [
        *_fit_indexers(rows, max_category_values or MAX_CATEGORY_VALUES),
        OneHotEncoder(
            inputCols=_INDEX_COLUMNS, outputCols=_ONE_HOT_COLUMNS, dropLast=False
        ),
        VectorAssembler(
            inputCols=[*MEASURES, *_ONE_HOT_COLUMNS],
            outputCol="raw_features",
            handleInvalid="keep",
        ),
    ]
    encoder = Pipeline(stages=stages).fit(rows)
    return with_scaling(encoder, rows) if standardize else encoder


def with_scaling(encoder: PipelineModel, rows: DataFrame) -> PipelineModel:
    """Append a scaler, fitted on ``rows``, that standardizes the encoder's ``raw_features`` into ``features``."""
    scaler = StandardScaler(
        inputCol="raw_features", outputCol="features", withMean=True
    )
    return PipelineModel([*encoder.stages, scaler.fit(encoder.transform(rows))])


def get_category_labels(encoder: PipelineModel) -> dict[str, list[str]]:
    """Return the encoder's labels for each categorical column, in index order."""
    return {
        indexer.getInputCol(): indexer.labels
        for indexer in encoder.stages[: len(PREFIXES)]
    }


def get_feature_indices(encoder: PipelineModel) -> dict[str, int]:
    """Map each numeric and one-hot feature name to its vector index. Slots for unseen values are omitted."""
    names: list[str | None] = list(MEASURES)
    for category, values in get_category_labels(encoder).items():
        names += [*(f"{PREFIXES[category]}_{value}" for value in values), None]
    return {name: slot for slot, name in enumerate(names) if name is not None}


def category_index(rows: DataFrame) -> DataFrame:
    """Return the label indices an encoder would learn from ``rows``, with counts. A null label marks unseen values."""
    unseen_df = create_local_df(
        rows.sparkSession,
        [(name, None, 0) for name in CATEGORICAL_COLUMNS],
        "attribute string, label string, row_count bigint",
    )
    ranked_df = number_summary_rows(
        _value_counts(rows).unionByName(unseen_df),
        _frequency_order(),
        "place",
        within=["attribute"],
    )
    return ranked_df.select(
        "attribute", (F.col("place") - 1).alias("label_index"), "label", "row_count"
    )


def one_hot_encode(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each candidate's category indices and one-hot vectors, using the indices learned from ``rows``."""
    return _with_one_hot_vectors(candidates, rows).select(
        "candidate_id", *_INDEX_COLUMNS, *_ONE_HOT_COLUMNS
    )


def build_feature_vectors(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    """Build unscaled feature vectors, dropping candidates with a null or NaN numeric feature."""
    encoded_df = _with_one_hot_vectors(
        with_duration_seconds(candidates).dropna(subset=MEASURES), rows
    )
    vectors = encoded_df.select(
        "candidate_id",
        F.concat(F.array(*MEASURES), *_ONE_HOT_COLUMNS).alias("raw_features"),
    )
    return vectors.select(
        "candidate_id", F.size("raw_features").alias("feature_count"), "raw_features"
    )


def compute_scaling_stats(rows: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation used to standardize each named feature.

    One-hot statistics are derived from value counts, so no vectors are built and there is no cardinality limit.
    """
    numeric_stats = aggregate_per_measure(
        rows, [], MEASURES, feature_mean=F.avg, deviation=F.stddev_samp
    )
    numeric_stats = numeric_stats.filter("feature_mean is not null")
    total = F.col("total")
    share = F.col("row_count") / F.col("total")
    prefix = F.create_map(*(F.lit(item) for pair in PREFIXES.items() for item in pair))[
        F.col("attribute")
    ]
    one_hot_stats = _value_counts(rows).withColumn(
        "total", rows.agg(F.count("*")).scalar()
    )
    one_hot_stats = one_hot_stats.withColumns(
        {
            "feature": F.concat_ws("_", prefix, "label"),
            "feature_mean": share,
            "deviation": F.sqrt(
                F.try_divide(share * (total - F.col("row_count")), total - 1)
            ),
        }
    )
    all_stats = one_hot_stats.unionByName(
        numeric_stats.withColumn("attribute", F.col("feature")),
        allowMissingColumns=True,
    )
    order = [
        F.array_position(F.lit([*MEASURES, *PREFIXES]), F.col("attribute")),
        *_frequency_order(),
    ]
    return number_summary_rows(all_stats, order, "place").select(
        (F.col("place") - 1).alias("slot"),
        "feature",
        "feature_mean",
        F.zeroifnull("deviation").alias("feature_stddev"),
    )


def _with_one_hot_vectors(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    """One-hot encode by joining to ``category_index``. Only the three vector sizes are collected to the driver."""
    index_df = materialize_with_size(category_index(rows))
    unseen_indices = dict(
        index_df.filter("label is null").select("attribute", "label_index").collect()
    )
    for category, index_col, one_hot_col in zip(
        PREFIXES, _INDEX_COLUMNS, _ONE_HOT_COLUMNS
    ):
        lookup_df = (
            index_df.filter(F.col("attribute") == category)
            .select("label", "label_index")
            .toDF(category, index_col)
        )
        candidates = lookup_join(candidates, lookup_df, [category], "left").fillna(
            {index_col: unseen_indices[category]}
        )
        leading_zeros, trailing_zeros = (
            F.array_repeat(F.lit(0.0), size)
            for size in (F.col(index_col), unseen_indices[category] - F.col(index_col))
        )
        candidates = candidates.withColumn(
            one_hot_col, F.concat(leading_zeros, F.lit([1.0]), trailing_zeros)
        )
    return candidates


def _value_counts(rows: DataFrame) -> DataFrame:
    values = rows.unpivot([], list(CATEGORICAL_COLUMNS), "attribute", "label")
    return values.groupBy("attribute", "label").agg(F.count("*").alias("row_count"))


def _frequency_order() -> list[Column]:
    return [F.desc("row_count"), F.asc("label")]


def _fit_indexers(rows: DataFrame, max_values: int) -> list[StringIndexerModel]:
    """Build the models that ``StringIndexer`` would fit, with an added cardinality check."""
    values = _value_counts(rows).orderBy(*_frequency_order()).take(max_values + 1)
    if len(values) > max_values:
        raise ValueError(
            f"The categories have over {max_values:,} values. Have fields shifted in an export?"
        )
    return [
        StringIndexerModel.from_labels(
            [row.label for row in values if row.attribute == name],
            name,
            index_col,
            "keep",
        )
        for name, index_col in zip(PREFIXES, _INDEX_COLUMNS)
    ]
