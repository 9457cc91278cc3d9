"""Run report sections over one catalogue, print them, and return the results in long format (one row per cell)."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitscope.analytics.catalog import deduplicate
from hitscope.jobs.common import VIEW_NAME, load_catalog
from hitscope.jobs.printing import print_table
from hitscope.operators.concurrency import run_concurrently
from hitscope.operators.materialize import workspace
from hitscope.operators.ranking import number_summary_rows

_PERCENTILE_COLUMNS = ("p50", "p75", "p90")


@dataclass(frozen=True)
class Section:
    """One table of a report. If ``captions`` is set, each genre is printed separately under its caption."""

    name: str
    title: str
    build: Callable[[DataFrame], DataFrame]
    order_by: tuple[str, ...] = ("genre",)
    descending: tuple[str, ...] = ()
    captions: Mapping[str, str] | None = None

    def order(self) -> list[Column]:
        return [
            F.desc(name) if name in self.descending else F.asc(name)
            for name in self.order_by
        ]


def run_sections(tracks: DataFrame, sections: Sequence[Section]) -> DataFrame:
    """Compute each section once, print them in order, and return one row per cell.

    Cells are keyed by ``section``, ``row_no`` and ``column_name``. Text is in ``text_value``, percentiles are in
    ``estimate`` and other numbers in ``number_value``, so that two runs of a report can be stored and compared.
    """
    with workspace(tracks.sparkSession) as keep:
        return _compute_and_print_sections(tracks, sections, keep)


def run_report(listings: DataFrame, sections: Sequence[Section]) -> DataFrame:
    """Deduplicate once and run the sections, then release the materialized tracks and redefine the view over ``listings``."""
    with workspace(listings.sparkSession) as keep:
        cells_df = _compute_and_print_sections(load_catalog(listings), sections, keep)
    deduplicate(listings).createOrReplaceTempView(VIEW_NAME)
    return cells_df


def _compute_and_print_sections(
    tracks: DataFrame,
    sections: Sequence[Section],
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def compute_section(section: Section) -> DataFrame:
        return keep(
            number_summary_rows(section.build(tracks), section.order(), "row_no")
        )

    tables = run_concurrently(
        tracks.sparkSession, (partial(compute_section, section) for section in sections)
    )
    for section, table in zip(sections, tables):
        _print_section(section, table)
    return reduce(DataFrame.union, map(_unpivot_to_cells, sections, tables))


def _print_section(section: Section, table: DataFrame) -> None:
    print(f"\n== {section.title} ==")
    sorted_df = table.orderBy("row_no").drop("row_no")
    if section.captions is None:
        print_table(sorted_df)
        return
    for genre, caption in section.captions.items():
        print(caption)
        print_table(sorted_df.filter(F.col("genre") == genre).drop("genre"))


def _unpivot_to_cells(section: Section, table: DataFrame) -> DataFrame:
    column_name = F.col("column_name")
    cell_value = F.col("cell")
    is_text = column_name.isin(
        [name for name, dtype in table.dtypes if dtype == "string"]
    )
    is_percentile = column_name.isin(*_PERCENTILE_COLUMNS)
    value_columns = table.drop("row_no").columns
    # Cast to string, the only type that can represent every value losslessly.
    cell_map = F.map_from_arrays(
        F.lit(value_columns),
        F.array(*(F.col(name).cast("string") for name in value_columns)),
    )
    return table.select(
        "row_no", F.explode(cell_map).alias("column_name", "cell")
    ).select(
        F.lit(section.name).alias("section"),
        "row_no",
        column_name,
        F.when(is_text, cell_value).alias("text_value"),
        F.when(~is_text & ~is_percentile, cell_value)
        .cast("double")
        .alias("number_value"),
        F.when(is_percentile, cell_value).cast("double").alias("estimate"),
    )
