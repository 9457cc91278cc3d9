"""The record label's business rules, such as focus genres and hit thresholds. Analyses use them as defaults."""

from typing import NamedTuple


class Cutoff(NamedTuple):
    """Minimum popularity for a near-hit and for a hit in one genre."""

    near_hit_min: int
    hit_min: int


# Genres in which the label signs artists, with their agreed 75th and 90th popularity percentiles.
CUTOFFS = {"Pop": Cutoff(72, 77), "Rap": Cutoff(63, 73)}
FOCUS_GENRES = tuple(CUTOFFS)

# Genres whose top tracks serve as the market benchmark.
BENCHMARK_GENRES = ("Pop", "Rock", "Rap")

# Sleeper search: the genre, the minimum popularity for a hit, and the exclusive upper bound for a sleeper.
SLEEPER_GENRE = "R&B"
SLEEPER_HIT_MIN = 54
SLEEPER_POPULARITY_THRESHOLD = 49

# Maximum track count and minimum mean popularity for an emerging artist.
EMERGING_MAX_TRACKS = 5
EMERGING_MIN_POPULARITY = 60

# Number of musical keys listed per genre in the scouting report.
TOP_KEYS = 5

# Audio measures used for track similarity and for comparing near-hits with hits, respectively.
SOUND_MEASURES = ("danceability", "energy", "loudness", "tempo", "duration_ms")
NEAR_HIT_MEASURES = (
    "duration_ms",
    "danceability",
    "energy",
    "loudness",
    "tempo",
    "valence",
    "speechiness",
)

# Decimal places used when reporting the mean of each audio measure.
REPORT_DECIMALS = {
    "acousticness": 4,
    "danceability": 4,
    "duration_ms": 2,
    "energy": 4,
    "instrumentalness": 6,
    "liveness": 4,
    "loudness": 2,
    "speechiness": 6,
    "tempo": 2,
    "valence": 4,
}
