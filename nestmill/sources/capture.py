"""Capture metadata that records when and by whom data was ingested."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CaptureMetadata:
    """Audit column values for ingested rows. Unset fields default to the current time and user."""

    at: datetime | None = None
    by: str | None = None

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add ``captured_at`` and ``captured_by`` as literals, so task retries produce the same values."""
        user = self.by or df.sparkSession.sparkContext.sparkUser()
        return df.withColumns(
            {
                "captured_at": F.lit(self.at or datetime.now(UTC)),
                "captured_by": F.lit(user),
            }
        )
