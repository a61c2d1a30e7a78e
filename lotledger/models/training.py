"""Time-based training split shared by the models."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.dates import timestamp_literal

# Default training cutoff: models are trained on documents dated before this timestamp.
TRAINING_END = datetime(2016, 1, 1, tzinfo=timezone.utc)


def is_before_cutoff(timestamp_col: str, cutoff: datetime) -> Column:
    """Return whether the timestamp is before the training cutoff. Null timestamps evaluate to false."""
    return (F.col(timestamp_col) < timestamp_literal(cutoff)).eqNullSafe(True)
