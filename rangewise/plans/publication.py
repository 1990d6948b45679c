"""Queries about the published window and training tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangewise.config import checkpoint_dir
from rangewise.operators import audit, revisions
from rangewise.operators.windows import WINDOW_COLUMNS
from rangewise.plans.inputs import Inputs
from rangewise.sources.upserts import UpsertTable


def restate_windows(published: UpsertTable, found: DataFrame, batch: int) -> None:
    """Replace the changed windows of a published table and add the missing ones; its other rows stay as they are."""
    published.upsert(found.where(F.col("change") != "same"), batch)


def published_windows(spark: SparkSession, path: str, like: DataFrame) -> UpsertTable:
    """The published window table at ``path``, with the column types of ``like``."""
    columns = ", ".join(f"{name} {kind}" for name, kind in like.select(WINDOW_COLUMNS).dtypes)
    return UpsertTable(spark, path, columns, revisions.KEYS)


def window_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What late and corrected bars have changed in each window since it was first published."""
    i = Inputs(spark, data_dir)
    checkpoint_dir(spark)
    first, late = revisions.first_versions(i.table("price_bars"), i.table("vol_bars"), i.instruments, i.hours)
    found = revisions.window_revisions(i.windows, first, late).checkpoint()
    return found.select(*revisions.KEYS, "change", *[f"{v}_{c}" for c in ("high", "low", "close") for v in ("first", "final")])


def publish_and_restate(spark: SparkSession, data_dir: str, path: str | None = None) -> UpsertTable:
    """Publish all windows as they first were, then restate them with the bars known today."""
    i = Inputs(spark, data_dir)
    path = path or f"{checkpoint_dir(spark)}/published-{uuid4().hex}"
    first, late = revisions.first_versions(i.table("price_bars"), i.table("vol_bars"), i.instruments, i.hours)
    first = first.checkpoint()
    found = revisions.window_revisions(i.windows, first, late).checkpoint()
    published = published_windows(spark, path, i.windows)
    untouched = found.where("change = 'same'").join(first.select(revisions.KEYS), revisions.KEYS, "left_anti").select(WINDOW_COLUMNS)
    published.upsert(first.unionByName(untouched), 0)
    restate_windows(published, found, 1)
    return published


def training_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each Monday of each instrument and horizon reached the training table, or what it lacked."""
    i = Inputs(spark, data_dir)
    return audit.training_row_audit(i.price, i.windows, i.features, i.hours.horizons)
