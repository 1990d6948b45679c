"""Market settings shared by all operators, and session helpers."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession


def _seconds(hhmm: str) -> int:
    hours, minutes = hhmm.split(":")
    return int(hours) * 3600 + int(minutes) * 60


@dataclass(frozen=True)
class MarketHours:
    """Trading-session settings in exchange wall time.

    The first hour is half-open ``[first_hour_start, first_hour_end)``; the last hour is closed
    ``[last_hour_start, last_hour_end]``. Windows run from ``session_open`` on their first day to
    ``session_close`` (inclusive) on their last day.
    """

    first_hour_start: str = "09:15"
    first_hour_end: str = "10:15"
    last_hour_start: str = "14:30"
    last_hour_end: str = "15:30"
    session_open: str = "09:15"
    session_close: str = "15:30"
    anchor_weekday: int = 0  # Monday, with Monday = 0
    expiry_weekday: int = 3  # Thursday
    horizons: tuple[int, ...] = field(default=(1, 2, 3, 4))

    @property
    def first_hour(self) -> tuple[int, int]:
        return _seconds(self.first_hour_start), _seconds(self.first_hour_end)

    @property
    def last_hour(self) -> tuple[int, int]:
        return _seconds(self.last_hour_start), _seconds(self.last_hour_end)

    @property
    def session(self) -> tuple[int, int]:
        return _seconds(self.session_open), _seconds(self.session_close)


DEFAULT_HOURS = MarketHours()

# Boundary between the two market eras compared throughout the studies.
ERA_CUTOFF = "2020-03-01"


def prepare_session(spark: SparkSession) -> None:
    """Session settings the studies rely on.

    The window-feature plans carry dozens of derived columns over ordered windows; Catalyst's
    constraint inference grows combinatorially on such plans and can exhaust the driver heap while
    planning. Filters are still pushed down without it, so it is switched off.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    Iterative operators cut lineage there. Where it is unset, a folder in the warehouse, which all
    executors share too, takes its place for the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path
