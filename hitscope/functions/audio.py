"""Column expressions for mood classification and for a track's distance from a mean audio profile."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Centroids of the (energy, valence) quadrants in report order, and the threshold that splits each axis.
MOOD_CENTROIDS = {
    "HAPPY-ENERGETIC": (0.75, 0.75),
    "DARK-ENERGETIC": (0.75, 0.25),
    "CHILL-HAPPY": (0.25, 0.75),
    "SAD-CHILL": (0.25, 0.25),
}
MOOD_HIGH_THRESHOLD = 0.5


def mood_order() -> Column:
    """Return the row's 1-based index in ``MOOD_CENTROIDS``; null if energy or valence is null. NaN counts as high."""
    low_energy, low_valence = (
        (F.col(axis) < MOOD_HIGH_THRESHOLD).cast("int")
        for axis in ("energy", "valence")
    )
    return 1 + 2 * low_energy + low_valence


def mood_name(mood_index: Column) -> Column:
    """Return the mood name for an index produced by ``mood_order``."""
    return F.try_element_at(F.lit(list(MOOD_CENTROIDS)), mood_index)


def profile_distance(profile: Column, measures: Sequence[str]) -> Column:
    """Compute the row's Euclidean distance from a struct of means, normalizing each deviation by its mean.

    Normalizing puts milliseconds and decibels on the same scale. A null value or a null or zero mean gives null.
    """
    return F.sqrt(
        sum(
            F.try_divide(F.col(name) - profile[name], profile[name]) ** 2
            for name in measures
        )
    )
