"""Test data builders. All names, IDs and malformed CSV lines are synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hitscope.schema import LISTING_COLUMNS, LISTING_TYPES
from hitscope.sources.tables import TABLE_TYPES

HEADER = ",".join(LISTING_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_UNIT_MEASURES = (
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "speechiness",
    "valence",
)


def make_listing(**overrides) -> dict:
    """Build a complete Pop listing from default values and the given overrides."""
    defaults = {
        **dict.fromkeys(LISTING_COLUMNS, 0.5),
        "genre": "Pop",
        "artist_name": "Artist",
        "track_name": "Song",
        "track_id": "t",
        "popularity": 50,
        "duration_ms": 200_000,
        "key": "C",
        "loudness": -8.0,
        "mode": "Major",
        "tempo": 120.0,
        "time_signature": "4/4",
    }
    return {**defaults, **overrides}


def make_reading(refresh_id: int, day_offset: float | None, **overrides) -> dict:
    """Build a reading fetched ``day_offset`` days after 2025-01-01."""
    start = datetime(2025, 1, 1)
    fetched_at = None if day_offset is None else start + timedelta(days=day_offset)
    return {
        "refresh_id": refresh_id,
        "fetched_at": fetched_at,
        "received_at": start,
        **make_listing(**overrides),
    }


def csv_line(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields.values() if isinstance(fields, dict) else fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_csv_lines(file_name: str, lines, header: str = HEADER) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": i, "line": line}
        for i, line in enumerate([header, *lines], 1)
    ]


def write_export(output_dir: Path, rows: list[dict]) -> str:
    """Write listings to a single CSV file and return its path."""
    path = output_dir / "export.csv"
    path.write_text("\n".join([HEADER, *map(csv_line, rows)]), "utf-8")
    return str(path)


def append_parquet_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table, so a running stream never sees a partial file."""
    table_dir = data_dir / f"{table}.parquet"
    staging_path = data_dir / "_draft"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLE_TYPES[table].items()]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), staging_path)
    staging_path.rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_data_dir(
    data_dir: Path, tables: dict[str, list[dict]], num_files: int = 3
) -> Path:
    """Write a complete data directory. Tables missing from ``tables`` are written empty."""
    for table in TABLE_TYPES:
        for part in range(num_files):
            append_parquet_file(data_dir, table, tables.get(table, [])[part::num_files])
    return data_dir


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with edge cases that are rare in real data.

    Covers ties, NaN and infinities, constant and all-null measures, strings with encoding-dependent sort order, numeric
    boundary values, and skew: one ID, one reading and one line each make up a third of their table.
    """
    rng = random.Random(7)
    listings = _edge_case_listings(rng)
    reading_track_ids = [
        None,
        *["t1"] * 300,
        *(f"t{rng.randrange(4300, 4700)}" for _ in range(1200)),
    ]
    readings = [
        make_reading(
            i,
            rng.choice([None, *range(8)]),
            **{**_random_listing(rng), "track_id": track_id},
        )
        for i, track_id in enumerate(reading_track_ids)
    ]
    readings += rng.sample(readings, 200) + [readings[5]] * 800
    candidates = [
        {**_random_listing(rng, non_finite=0.02), "candidate_id": i} for i in range(300)
    ]
    candidates.append(
        make_listing(
            candidate_id=-1, genre="Polka", key="Db", mode="Modal", time_signature="7/8"
        )
    )
    cutoffs = [
        ("Pop", 60, 80),
        ("Rap", 70, 70),
        ("R&B", 75, 40),
        ("Drone", 1, 2),
        ("Noise", 30, 50),
        ("", 5, 50),
    ]
    cutoffs += [("Silence", 0, 0), ("Polka", 10, 20)]
    for rows in (listings, readings):
        rng.shuffle(rows)
    return {
        "tracks": listings,
        "track_csv_lines": _edge_case_csv_lines(rng, listings),
        "track_refreshes": readings,
        "candidate_tracks": candidates,
        "hit_thresholds": [
            dict(zip(TABLE_TYPES["hit_thresholds"], row)) for row in cutoffs
        ],
    }


def _random_listing(rng: random.Random, non_finite: float = 0.0) -> dict:
    genres = (
        ["Pop"] * 6
        + ["Rap"] * 5
        + ["Rock"] * 5
        + ["R&B"] * 3
        + ["Ambient", "pop", "Rap ", "", " ", "～", "🎶"]
    )
    artists = ["House Band"] * 8 + [
        " House Band ",
        "",
        "  ",
        "Tab\t",
        "🎶" * 23,
        "～",
        'The "Q", Jr.',
        "A\\",
    ]
    row = make_listing(
        genre=rng.choice(genres),
        artist_name=(
            rng.choice(artists)
            if rng.random() < 0.5
            else f"Artist {rng.randrange(700)}"
        ),
        track_name=rng.choice(
            [
                "Song",
                " Song",
                "",
                "<b>",
                'Say ""hi"", twice',
                f"Song {rng.randrange(50)}",
            ]
        ),
        popularity=rng.randrange(101),
        duration_ms=rng.randrange(0, 400_000, 1001),
        key=rng.choice(["C", "C", "C#", "D", "E", "F", "～", "🎶", "c", " C", " ", ""]),
        loudness=-rng.randrange(600) / 10,
        mode=rng.choice(["Major", "Major", "Minor", "Minor", "major", "  "]),
        tempo=rng.randrange(2000) / 10,
        time_signature=rng.choice(["4/4", "4/4", "4/4", "3/4", "5/4", " ", ""]),
        **{
            name: rng.choice([0.5, rng.random(), rng.random()])
            for name in _UNIT_MEASURES
        },
    )
    for name, dtype in LISTING_TYPES.items():
        if rng.random() < 0.02:
            row[name] = None
        elif dtype == "double" and rng.random() < non_finite:
            row[name] = rng.choice([math.nan, math.inf, -math.inf])
    return row


def _edge_case_listings(rng: random.Random) -> list[dict]:
    rows = [{**_random_listing(rng), "track_id": f"t{i}"} for i in range(4500)]
    for row in rng.choices(rows, k=1500):
        column = rng.choice(
            [*LISTING_COLUMNS[:3], *LISTING_COLUMNS[4:], *["genre"] * 8]
        )
        rows.append({**row, column: _random_listing(rng)[column]})
    rows += [
        {**_random_listing(rng, 0.01), "genre": "Noise", "track_id": f"n{i}"}
        for i in range(120)
    ]
    rows += [
        make_listing(
            genre="Drone", track_id=f"d{i}", popularity=i, energy=0.1, liveness=None
        )
        for i in range(37)
    ]
    rows += [
        make_listing(genre="Silence", track_id=f"s{i}", tempo=0.0, energy=i / 50)
        for i in range(40)
    ]
    rows += [
        make_listing(
            genre="Solo", track_id="", popularity=2**31 - 1, duration_ms=-(2**31)
        ),
        make_listing(genre="Debt", track_id="T1", popularity=-5),
        make_listing(track_id="nan", valence=math.nan, popularity=74),
        make_listing(track_id="inf", genre="Rap", energy=math.inf, popularity=3),
        make_listing(track_id="far", genre="R&B", tempo=math.nan, popularity=3),
    ]
    rows += [{**_random_listing(rng), "track_id": None} for _ in range(200)]
    return rows + [make_listing(track_id="hot", popularity=80)] * (len(rows) // 2)


def _edge_case_csv_lines(rng: random.Random, listings: list[dict]) -> list[dict]:
    numeric_edge_cases = [
        "n/a",
        "57.5",
        "120 bpm",
        "7d",
        "0x1p3",
        "-",
        "+5",
        "1e3",
        ".5",
        "5.",
        "2147483648",
        "٣",
        "98,5",
    ]
    lines = ["", "   ", "\t", HEADER, "#comment", ",", "," * 17, '""']
    for row in listings:
        fields = [
            None if isinstance(value, float) and not math.isfinite(value) else value
            for value in row.values()
        ]
        corruption_case = rng.randrange(100)
        if corruption_case < 3:
            fields[rng.choice([4, 5, 7, 12, 15, 17])] = rng.choice(numeric_edge_cases)
        elif corruption_case == 3:
            fields = fields[: rng.randrange(2, 18)]
        elif corruption_case == 4:
            fields += [rng.choice(["", "x"])] * rng.randrange(1, 3)
        lines.append(csv_line(fields))
    return (
        make_csv_lines("b.csv", lines[:500])
        + make_csv_lines("a.csv", lines[500:])
        + make_csv_lines("only_header.csv", [])
    )
