"""Which published expiry windows have changed since, and how to restate them.

A window is published at midnight UTC on the Saturday after its expiry, from the bars received by
then. Only bars that came later can change it, so only instruments and publications with such a bar
are worked out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangewise.config import DEFAULT_HOURS, MarketHours
from rangewise.operators.windows import WINDOW_COLUMNS, expiry_windows
from rangewise.sources.bars import PRICE_OUTPUT, VOL_OUTPUT, label_bars, price_offsets, usable_bars, vol_offsets

KEYS = ["symbol", "week_num", "mon_date"]
SEPARATOR = "\u001f"  # between an instrument and a publication date
TO_PUBLICATION = 5  # days from the Monday of a one-week window


def publication_date(mon_date: Column, week_num: Column) -> Column:
    return F.date_add(mon_date, (TO_PUBLICATION + 7 * (week_num - 1)).cast("int"))


def _received_by(day: Column) -> Column:
    return F.col("received_at") < F.timestamp_seconds(F.unix_date(day) * 86400)


def _with_publications(bars: DataFrame, hours: MarketHours) -> DataFrame:
    """Each bar once for every publication (``published``) of windows that can hold its day."""
    day = F.to_date("ts")
    # Windows end two days before they are published, and begin on the Monday of the longest horizon.
    first = F.date_add(day, (2 + F.pmod(5 - F.weekday(F.date_add(day, 2)), F.lit(7))).cast("int"))
    longest = max(hours.horizons)
    dates = F.filter(F.transform(F.sequence(F.lit(0), F.lit(longest)), lambda i: F.date_add(first, (7 * i).cast("int"))), lambda d: d <= F.date_add(day, 7 * longest - 2))
    return bars.withColumn("published", F.explode(dates))


def first_versions(price_bars: DataFrame, vol_bars: DataFrame, instruments: DataFrame, hours: MarketHours = DEFAULT_HOURS) -> tuple[DataFrame, DataFrame]:
    """Windows as first published, for publications that a later bar may have changed.

    Returns those windows, and the (symbol, published) pairs that they cover.
    """
    price = _with_publications(usable_bars(label_bars(price_bars, price_offsets(instruments), "symbol")), hours)
    vix = _with_publications(usable_bars(label_bars(vol_bars, vol_offsets(instruments), "vol_symbol")), hours)
    levels = instruments.select("symbol", "vol_symbol")
    late_price = price.where(~_received_by(F.col("published"))).select("symbol", "published")
    late_vix = vix.where(~_received_by(F.col("published"))).select("vol_symbol", "published").distinct().join(levels, "vol_symbol")
    late = late_price.unionByName(late_vix.select("symbol", "published")).distinct().checkpoint()

    def known(bars: DataFrame, key: str, wanted: DataFrame, columns: list[str]) -> DataFrame:
        """The bars as they stood at each wanted publication, which becomes a part of their key."""
        bars = bars.where(_received_by(F.col("published"))).join(wanted.select(key, "published").distinct(), [key, "published"], "left_semi")
        latest = Window.partitionBy(key, "published", "ts").orderBy(F.col("received_at").desc())
        bars = bars.withColumn("version", F.row_number().over(latest)).where("version = 1")
        return bars.withColumn(key, F.concat_ws(SEPARATOR, key, "published")).select(columns)

    pairs = late.join(levels, "symbol", "left")
    then = expiry_windows(
        known(price, "symbol", late, PRICE_OUTPUT), known(vix, "vol_symbol", pairs.where("vol_symbol is not null"), VOL_OUTPUT),
        pairs.select(F.concat_ws(SEPARATOR, "symbol", "published").alias("symbol"), F.when(F.col("vol_symbol").isNotNull(), F.concat_ws(SEPARATOR, "vol_symbol", "published")).alias("vol_symbol")),
        hours,
    )
    parts = F.split("symbol", SEPARATOR)
    then = then.withColumns({"published": parts[1].cast("date"), "symbol": parts[0]})
    return then.where(F.col("published") == publication_date(F.col("mon_date"), F.col("week_num"))).select(*WINDOW_COLUMNS), late


def window_revisions(final: DataFrame, first: DataFrame, late: DataFrame) -> DataFrame:
    """Compare the present windows with their first versions.

    Returns every present window with all its columns, ``change`` (added, changed or same) and the
    extremes and expiry close of both versions (``first_*`` and ``final_*``).
    """
    values = [c for c in WINDOW_COLUMNS if c not in KEYS]
    before = first.select(*KEYS, F.struct(*values).alias("before"))
    touched = late.withColumn("touched", F.lit(True))
    published = publication_date(F.col("mon_date"), F.col("week_num"))
    joined = final.withColumn("published", published).join(touched, ["symbol", "published"], "left").join(before, KEYS, "left")
    now = F.struct(*values)
    then = F.when(F.col("touched"), F.col("before")).otherwise(now)
    change = F.when(then.isNull(), "added").when(then.eqNullSafe(now), "same").otherwise("changed")
    shown = {"high": "n_week_high", "low": "n_week_low", "close": "exp_close"}
    return joined.withColumn("then", then).select(
        *WINDOW_COLUMNS, change.alias("change"),
        *[c for name, column in shown.items() for c in (F.col("then")[column].alias(f"first_{name}"), F.col(column).alias(f"final_{name}"))],
    )
