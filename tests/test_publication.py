"""Revisions of published windows, the audit of training rows, ledger scores and shared tables."""

import datetime as dt

import pytest
from helpers import assert_frames_match
from pyspark.sql import functions as F

from rangewise.operators import revisions
from rangewise.operators.windows import expiry_windows
from rangewise.plans import publication
from rangewise.plans.inputs import Inputs
from rangewise.sources.bars import clean_price_bars, clean_vol_bars
from rangewise.sources.tables import shared_table

KEYS = revisions.KEYS


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return Inputs(spark, small_dir)


@pytest.fixture(scope="module")
def revised(spark, small_dir):
    return publication.window_revisions(spark, small_dir).toPandas()


def test_first_versions_equal_a_rebuild_from_the_bars_of_that_time(inputs, revised):
    assert {"changed", "same"} <= set(revised.change)
    published = revised.apply(lambda r: r.mon_date + dt.timedelta(days=5 + 7 * (r.week_num - 1)), axis=1)
    assert (revised.first_high.isna() | (revised.change != "added")).all()
    for day in sorted(set(published[revised.change != "same"]))[:2]:
        then = [inputs.table(t).where(F.unix_timestamp("received_at") < F.unix_date(F.lit(day)) * 86400) for t in ("price_bars", "vol_bars")]
        bars = clean_price_bars(then[0], inputs.instruments), clean_vol_bars(then[1], inputs.instruments)
        rebuilt = expiry_windows(*bars, inputs.instruments).toPandas().set_index(KEYS)
        for r in revised[published == day].itertuples():
            key = (r.symbol, r.week_num, r.mon_date)
            assert (key in rebuilt.index) == (r.change != "added")
            if r.change != "added":
                found = rebuilt.loc[key]
                assert [r.first_high, r.first_low, r.first_close] == pytest.approx([found.n_week_high, found.n_week_low, found.exp_close], nan_ok=True)


def test_restated_table_equals_a_full_rebuild(spark, small_dir, inputs, revised, scratch_dir):
    published = publication.publish_and_restate(spark, small_dir, f"{scratch_dir}/published")
    assert_frames_match(published.read().toPandas(), inputs.windows.toPandas(), KEYS)
    restated = published.changes(0).count()
    assert restated == (revised.change != "same").sum() < len(revised)


def test_audit_explains_every_monday(spark, small_dir, inputs):
    found = publication.training_row_audit(spark, small_dir).toPandas()
    assert not found.duplicated(KEYS).any()
    kept = found[found.outcome == "kept"].set_index(KEYS).index
    assert set(kept) == set(inputs.features.select(KEYS).toPandas().set_index(KEYS).index)
    reasons = found.set_index(KEYS).outcome
    windows = inputs.windows.toPandas().sort_values("mon_date")
    for _, own in windows.groupby(["symbol", "week_num"]):
        first = [reasons[tuple(k)] for k in own[KEYS].head(11).itertuples(index=False)]
        assert set(first) == {"warm_up"}
    without = set(found[found.outcome.isin(["no_monday_bars", "no_first_hour"])].set_index(KEYS).index)
    assert not without & set(windows.set_index(KEYS).index)


def test_shared_table_is_written_once_for_each_version(spark):
    built = []

    def build():
        built.append(1)
        return spark.createDataFrame([("007", 1.5), ("x y", None)], "code string, v double")

    version = f"test-{id(built)}"
    for _ in range(2):
        found = shared_table(spark, version, "t", build, ["code"])
        assert found.dtypes == [("code", "string"), ("v", "double")] and {tuple(r) for r in found.collect()} == {("007", 1.5), ("x y", None)}
    assert len(built) == 1
    shared_table(spark, f"{version}-changed", "t", build, ["code"])
    assert len(built) == 2
