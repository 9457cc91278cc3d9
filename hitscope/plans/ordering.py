"""Sort order for printing and exporting the results of predefined queries."""

from pyspark.sql import DataFrame

# Sort keys for queries whose key columns are not the leading columns of the result.
_KEYS = {
    "catalog_upsert": ("track_id",),
    "dedup_tracks": ("track_id",),
    "investment_shortlist": ("genre", "rank_in_genre"),
}


def report_order(query_name: str, result: DataFrame) -> list[str]:
    """Return the sort columns: any rank columns, then the query's key, then the remaining columns as tie-breakers."""
    rank_columns = [
        column for column in ("overall_place", "place") if column in result.columns
    ]
    return list(
        dict.fromkeys([*rank_columns, *_KEYS.get(query_name, ()), *result.columns])
    )
