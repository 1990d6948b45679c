"""Manually entered first-hour values: normalisation of missing and invalid numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangewise.functions.columns import clean_double

MANUAL_VALUES = ["price_open", "price_high", "price_low", "price_close", "vix_open", "vix_high", "vix_low", "vix_close"]


def clean_manual_inputs(requests: DataFrame, policies: tuple[str, ...] = ("drop", "zero", "mean")) -> DataFrame:
    """NaN and infinities become null; then each policy drops, zero-fills or mean-fills."""
    base = requests.select("request_id", *[clean_double(c).alias(c) for c in MANUAL_VALUES])
    parts = []
    if "drop" in policies:
        parts.append(base.dropna(subset=MANUAL_VALUES).withColumn("policy", F.lit("drop")))
    if "zero" in policies:
        parts.append(base.fillna(0.0, subset=MANUAL_VALUES).withColumn("policy", F.lit("zero")))
    if "mean" in policies:
        # One row of column means, attached to every request through a constant key.
        means = base.agg(*[F.avg(c).alias(f"_m_{c}") for c in MANUAL_VALUES]).withColumn("_k", F.lit(1))
        filled = base.withColumn("_k", F.lit(1)).join(F.broadcast(means), on="_k")
        parts.append(filled.select("request_id", *[F.coalesce(F.col(c), F.col(f"_m_{c}")).alias(c) for c in MANUAL_VALUES]).withColumn("policy", F.lit("mean")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("request_id", "policy", *MANUAL_VALUES)
