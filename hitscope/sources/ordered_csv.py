"""CSV exports that preserve row order and round-trip losslessly."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from hitscope.operators.materialize import materialize
from hitscope.operators.ranking import number_rows
from hitscope.schema import to_ddl
from hitscope.sources.versions import VersionedFolder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_ordered_csv(df: DataFrame, order_by: Sequence[str], output_dir: str) -> str:
    """Write ``df`` as a new version under ``output_dir``, isolated from earlier exports, and return its path.

    Reading the files in name order yields rows sorted by ``order_by``. Nulls are written as empty fields, empty strings
    as ``""``, and nested values as JSON.
    """
    string_columns = [
        (
            F.col(field.name).cast("string")
            if isinstance(field.dataType, AtomicType)
            else F.to_json(field.name)
        )
        for field in df.schema
    ]
    with VersionedFolder(df.sparkSession, output_dir).new_version() as path:
        df.orderBy(*order_by).select(*string_columns).toDF(*df.columns).write.options(
            **_CSV_OPTIONS
        ).csv(path)
    return path


def read_ordered_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a ``write_ordered_csv`` export, prepending each record's 1-based position as ``record_no``."""
    # Spark reads empty strings as null unless nullValue is a sentinel that never occurs in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    raw_records = reader.csv(path, to_ddl(dict.fromkeys(schema.names, "string")))
    # In multiLine mode each file is read by a single task, so these IDs are consecutive within a file.
    sort_keys = F.col("_metadata.file_name").alias(
        "_file"
    ), F.monotonically_increasing_id().alias("_place")
    records = materialize(raw_records.select("*", *sort_keys))
    numbered = number_rows(
        records, ["_file", "_place"], {"record_no": []}, in_runs=True
    )
    typed_columns = [
        (
            F.col(name).cast(dtype)
            if isinstance(dtype, AtomicType)
            else F.from_json(name, dtype).alias(name)
        )
        for name, dtype in ((field.name, field.dataType) for field in schema)
    ]
    return numbered.select("record_no", *typed_columns)
