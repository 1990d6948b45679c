"""Stored quote-service responses: each instrument's last price and VIX level per snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangewise.functions.columns import round_half_away

NUMBER_TYPES = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


def _entries(payload: Column) -> Column:
    """Array of (index, value) parsed from ``{"data": [{"index": ..., "last": ...}, ...]}``.

    ``value`` is null unless ``last`` is a JSON number. Unparseable payloads give null.
    """
    items = F.try_variant_get(F.try_parse_json(payload), "$.data", "array<variant>")
    return F.transform(
        items,
        lambda e: F.struct(
            F.try_variant_get(e, "$.index", "string").alias("index"),
            F.when(
                F.schema_of_variant(F.try_variant_get(e, "$.last", "variant")).rlike(NUMBER_TYPES),
                F.try_variant_get(e, "$.last", "double"),
            ).alias("value"),
        ),
    )


def _last_match(entries: Column, name: Column) -> Column:
    """Value of the last entry whose index equals ``name`` exactly (later entries win)."""
    return F.try_element_at(F.filter(entries, lambda e: e["index"] == name), F.lit(-1))["value"]


def quote_levels(snapshots: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row per (snapshot, instrument of the snapshot's exchange) with price and VIX levels.

    Snapshots are joined to the (small) instrument table by exchange; matching is per-row array
    work, so nothing is exploded or shuffled beyond that join.
    """
    parsed = snapshots.select("snapshot_id", "fetched_at", "exchange", _entries(F.col("payload")).alias("entries"))
    inst = instruments.select("symbol", "exchange", "quote_name", "vol_quote_name")
    j = parsed.join(inst, on="exchange", how="inner")
    return j.select(
        "snapshot_id", "symbol", "fetched_at",
        _last_match(F.col("entries"), F.col("quote_name")).alias("price_last"),
        _last_match(F.col("entries"), F.col("vol_quote_name")).alias("vix_last"),
    )


BAND_DAYS = (7, 15, 30, 45, 60, 365)


def implied_bands(levels: DataFrame, days: tuple[int, ...] = BAND_DAYS) -> DataFrame:
    """Expected move price x VIX / 100 x sqrt(days / 365) and the band around the price."""
    rows = levels.filter(F.col("price_last").isNotNull() & F.col("vix_last").isNotNull()).withColumn(
        "days", F.explode(F.array(*[F.lit(int(d)) for d in days]))
    )
    move = F.col("price_last") * F.col("vix_last") / 100 * F.sqrt(F.col("days") / 365.0)
    return rows.select(
        "snapshot_id", "symbol", "days",
        round_half_away(F.col("price_last") - move, 2).alias("lower"),
        round_half_away(F.col("price_last") + move, 2).alias("upper"),
        round_half_away(move, 2).alias("range"),
    )
