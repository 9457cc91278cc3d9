"""Listing schema and column groups."""

from collections.abc import Mapping

# Column names and types in table order, which is also the field order of a CSV export.
LISTING_TYPES = {
    "genre": "string",
    "artist_name": "string",
    "track_name": "string",
    "track_id": "string",
    "popularity": "int",
    "acousticness": "double",
    "danceability": "double",
    "duration_ms": "int",
    "energy": "double",
    "instrumentalness": "double",
    "key": "string",
    "liveness": "double",
    "loudness": "double",
    "mode": "string",
    "speechiness": "double",
    "tempo": "double",
    "time_signature": "string",
    "valence": "double",
}

LISTING_COLUMNS = tuple(LISTING_TYPES)
NUMERIC_COLUMNS = tuple(
    name for name, dtype in LISTING_TYPES.items() if dtype != "string"
)
AUDIO_MEASURES = tuple(name for name in NUMERIC_COLUMNS if name != "popularity")
CATEGORICAL_COLUMNS = ("key", "mode", "time_signature")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
