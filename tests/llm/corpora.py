"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitscope.operators.materialize import create_local_df

_SYLLABLES = ["ba", "ko", "mi", "ré", "tu", "sa", "ño", "le", "vi", "du", "ße", "pa"]

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_COLUMNS = """score margin spans size fingerprint digest keep_id group_size line line_no leaf shape template
    count row rank item draw bin offset sequence_id window place part parts turns label host path rule verdict
    _salt""".split()


def random_words(seed: int, count: int) -> list[str]:
    """Generate nonsense words deterministically from the seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def text_of(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


LONG_TEXT = text_of(-1, 200_000)

# Nulls, empty and blank texts, a text longer than a chunk, a very long word, a duplicate row and an ID with two texts.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\r "),
    (-4, LONG_TEXT),
    (-5, "x" * 3000),
    (-6, "twice 🎶 the same"),
    (-6, "twice 🎶 the same"),
    (-7, "a lesser text"),
    (-7, "the greater text"),
    (None, "a text without an id"),
]


def make_documents_df(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Create a repartitioned DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    ).repartition(num_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def texts_by_id(rows) -> dict[int, str]:
    """Map each non-null doc_id to its lexicographically greatest text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
