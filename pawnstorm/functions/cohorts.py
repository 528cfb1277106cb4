"""Cohort predicates and the flag-then-drop step that applies them.

Each predicate is a Column that is true for a game that is kept. A NULL input
(an unparsed rating or time control) makes the predicate NULL, which the
cohort treats as a failure, so bad tags flag a game instead of failing a job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawnstorm.functions.plies import has_annotated_ply


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_rated(white: Column | str = "WhiteElo", black: Column | str = "BlackElo") -> Column:
    """Both ratings parsed as integers."""
    return _col(white).isNotNull() & _col(black).isNotNull()


def is_timed(base: Column | str = "StartingTime") -> Column:
    """The time control parsed as base+increment (so '-' and '600' fail)."""
    return _col(base).isNotNull()


def rating_gap_within(max_gap: int = 200, white: Column | str = "WhiteElo",
                      black: Column | str = "BlackElo") -> Column:
    """|white - black| <= max_gap: an evenly matched game."""
    return F.abs(_col(white) - _col(black)) <= F.lit(max_gap)


def mean_rating_between(lo: int = 1000, hi: int = 2000, white: Column | str = "WhiteElo",
                        black: Column | str = "BlackElo") -> Column:
    """floor((white + black) / 2) in [lo, hi]; 2000.5 floors to 2000 and passes."""
    mean = F.floor((_col(white).cast("bigint") + _col(black).cast("bigint")) / F.lit(2))
    return mean.between(lo, hi)


def base_time_at_least(seconds: int = 600, base: Column | str = "StartingTime") -> Column:
    """A slow game, whatever the increment."""
    return _col(base) >= F.lit(seconds)


def has_annotations(movetext: Column | str = "Movetext") -> Column:
    """At least one ply with an evaluation and a clock."""
    return has_annotated_ply(movetext)


def bucket_gap_within(max_gap: int = 2, white: Column | str = "WhiteEloRange",
                      black: Column | str = "BlackEloRange") -> Column:
    """Rating buckets at most ``max_gap`` apart."""
    return F.abs(_col(white) - _col(black)) <= F.lit(max_gap)


def mean_bucket_between(lo: int = 8, hi: int = 22, white: Column | str = "WhiteEloRange",
                        black: Column | str = "BlackEloRange") -> Column:
    """floor of the mean of the two buckets in [lo, hi]."""
    mean = F.floor((_col(white).cast("bigint") + _col(black).cast("bigint")) / F.lit(2))
    return mean.between(lo, hi)


def all_hold(predicates: Sequence[Column]) -> Column:
    """Conjunction of predicates in which NULL counts as false."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & F.coalesce(p, F.lit(False))
    return cond


def apply_cohort(df: DataFrame, predicates: Sequence[Column], drop: bool = True) -> DataFrame:
    """Set ``MarkAsDeleted`` where any predicate fails; then drop flagged rows if ``drop``."""
    flagged = df.withColumn("MarkAsDeleted", ~all_hold(predicates))
    if drop:
        flagged = flagged.filter(~F.col("MarkAsDeleted"))
    return flagged


@dataclass(frozen=True)
class MoveCohort:
    """Slow, evenly matched, annotated games of mid-range ratings."""

    max_gap: int = 200
    mean_lo: int = 1000
    mean_hi: int = 2000
    min_base: int = 600

    def steps(self) -> list[tuple[str, Column]]:
        """Named predicates in the order the move cohort applies them."""
        return [
            ("rated", is_rated()),
            ("timed", is_timed()),
            ("gap", rating_gap_within(self.max_gap)),
            ("mean", mean_rating_between(self.mean_lo, self.mean_hi)),
            ("slow", base_time_at_least(self.min_base)),
            ("annotated", has_annotations()),
        ]

    def predicates(self) -> list[Column]:
        return [p for _, p in self.steps()]


@dataclass(frozen=True)
class PlayerCohort:
    """Games whose rating buckets are close and mid-range."""

    max_bucket_gap: int = 2
    mean_bucket_lo: int = 8
    mean_bucket_hi: int = 22

    def steps(self) -> list[tuple[str, Column]]:
        """Named predicates in the order the player cohort applies them."""
        return [
            ("rated", is_rated()),
            ("bucket_gap", bucket_gap_within(self.max_bucket_gap)),
            ("bucket_mean", mean_bucket_between(self.mean_bucket_lo, self.mean_bucket_hi)),
        ]

    def predicates(self) -> list[Column]:
        return [p for _, p in self.steps()]
