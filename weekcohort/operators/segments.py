"""What a customer is counted against: a brand, a cuisine tag, or the whole platform.

A segment turns rollup or cohort rows into rows keyed by
``(passenger_id, <segment column>)``. Brands use ``business_name`` as stored;
cuisines explode the outlet's cuisine text into one row per tag occurrence, so
an order counts fully for every tag of its outlet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from weekcohort.functions.tags import explode_tags


@dataclass(frozen=True)
class Segment:
    column: str | None
    from_tags: bool = False
    distinct_tags: bool = False

    @property
    def keys(self) -> list[str]:
        """Pair key: the customer plus the segment column (just the customer for the platform)."""
        return ["passenger_id"] + ([self.column] if self.column else [])

    def expand(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` carrying the segment column (one row per tag occurrence for cuisines)."""
        if self.from_tags:
            return explode_tags(df, "primary_cuisine_names", self.column, self.distinct_tags)
        return df


BRAND = Segment("business_name")
CUISINE = Segment("cuisine", from_tags=True)
CUISINE_DISTINCT_TAGS = Segment("cuisine", from_tags=True, distinct_tags=True)
PLATFORM = Segment(None)
