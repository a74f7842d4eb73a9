"""Numeric scores for guest feedback on flights and rentals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

# Scores for the four rating labels on the feedback form.
VERDICT_SCORES = {
    "Great experience!": 5,
    "Good service": 4,
    "Average": 3,
    "Poor experience": 1,
}


def flight_score(verdict: Column) -> Column:
    """Map a flight rating label to its score, or null if there is no exact match."""
    return coalesce(
        *(when(verdict == label, score) for label, score in VERDICT_SCORES.items())
    )


def rental_score(verdict: Column) -> Column:
    """Map a rental rating label to its score; unknown labels score lowest and null stays null."""
    default_score = when(verdict.isNotNull(), min(VERDICT_SCORES.values()))
    return coalesce(flight_score(verdict), default_score)
