"""API endpoint names and the valid ranges of their parameters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LIKE = "like"
ARTIST_STATS = "artist_stats"
ARTIST_ALBUMS = "artist_albums"
TOP_LIKES = "top_likes"


@dataclass(frozen=True)
class Parameter:
    """An optional integer parameter with inclusive bounds, validated as a request column or a function argument."""

    name: str
    lowest: int
    highest: int
    default: int | None = None

    def check(self, value: int | None) -> None:
        if value is not None and not self.lowest <= value <= self.highest:
            raise ValueError(
                f"{self.name} must be between {self.lowest} and {self.highest}, not {value}"
            )

    def is_valid(self) -> Column:
        return F.col(self.name).isNull() | F.col(self.name).between(
            self.lowest, self.highest
        )

    def or_default(self) -> Column:
        return F.coalesce(self.name, F.lit(self.default)).alias(self.name)


# Bounds and defaults from the service's public API.
RELEASE_YEAR = Parameter("release_year", 1900, 2100)
PAGE_SIZE = Parameter("page_size", 1, 200, default=20)
WINDOW_MINUTES = Parameter("window_minutes", 1, 1440, default=60)
TOP_LIMIT = Parameter("top_limit", 1, 200, default=10)
