"""The streaming jobs against batch runs over the same bars, with stops, failures and late corrections."""

import pytest
from helpers import assert_frames_match
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rangewise.plans.inputs import Inputs
from rangewise.streaming import bars
from rangewise.sources.upserts import UpsertTable


def deliver(table, folder, n, parts=4):
    """The n-th part of a table by arrival time; the third part arrives first, so corrections come out of order."""
    bounds = table.approxQuantile("at", [i / parts for i in range(1, parts)], 0.01)
    low, high = ([float("-inf"), *bounds][n], [*bounds, float("inf")][n])
    table.where((F.col("at") >= low) & (F.col("at") < high)).drop("at").write.parquet(f"{folder}/{n}")


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return Inputs(spark, small_dir)


def arrivals(inputs, name):
    return inputs.table(name).withColumn("at", F.col("received_at").cast("double"))


def test_bars_equal_the_batch_result_after_a_failure(spark, inputs, scratch_dir, monkeypatch):
    raw, out = arrivals(inputs, "price_bars"), f"{scratch_dir}/out"
    run = lambda: bars.ingest_price_stream(spark, f"{scratch_dir}/in/*", inputs.instruments, out, files_per_batch=1).awaitTermination()
    for n in (2, 0):
        deliver(raw, f"{scratch_dir}/in", n)
    run()
    deliver(raw, f"{scratch_dir}/in", 1)
    write, failures = UpsertTable.upsert, []

    def fail_once(table, rows, batch):
        write(table, rows, batch)
        if not failures:
            failures.append(batch)
            raise OSError("the executor is lost after the batch is written")

    monkeypatch.setattr(UpsertTable, "upsert", fail_once)
    with pytest.raises(StreamingQueryException):
        run()
    deliver(raw, f"{scratch_dir}/in", 3)
    run()
    assert failures
    found = bars.clean_price_table(spark, out).read()
    expected = inputs.price
    assert found.columns == expected.columns
    assert_frames_match(found.toPandas(), expected.toPandas(), ["symbol", "ts"])
    # Every delivered row is in the clean table, replaced by a later one, or rejected.
    rejected = spark.read.parquet(f"{out}/quarantine").drop("batch")
    assert rejected.where("reject_reason is null").count() == 0
    versions = bars.clean_price_table(spark, out).changes().count()
    assert expected.count() <= versions <= raw.count() - rejected.count()


def test_features_equal_the_batch_result(spark, inputs, scratch_dir):
    out, scored = f"{scratch_dir}/out", {}
    count = lambda rows, batch: scored.update({batch: rows.count()})
    for parts in ((3, 0), (1, 2)):  # a stop in between
        for n in parts:
            deliver(arrivals(inputs, "price_bars"), f"{scratch_dir}/price", n)
            deliver(arrivals(inputs, "vol_bars"), f"{scratch_dir}/vix", n)
        query = bars.first_hour_stream(
            spark, f"{scratch_dir}/price/*", f"{scratch_dir}/vix/*", inputs.instruments, out, files_per_batch=1, on_change=count
        )
        query.awaitTermination()
    found = bars.feature_table(spark, out).read()
    expected = bars.first_hour_features(inputs.price, inputs.vix, inputs.instruments)
    assert_frames_match(found.toPandas(), expected.toPandas(), ["symbol", "trade_date"])
    assert sum(scored.values()) >= expected.count() and len(scored) >= 4


def test_newest_version_wins_and_folding_keeps_it(spark, scratch_dir):
    schema = "k string, v int, at int"
    table = UpsertTable(spark, f"{scratch_dir}/t", schema, ["k"], "at", fold_every=2)
    assert table.read().count() == 0
    batches = [[("a", 1, 5), ("a", 2, 4), ("b", 1, 1)], [("a", 3, 3), ("b", 2, 2)], [("c", 1, None), ("b", 3, 2)], [("c", 2, 1)]]
    for batch, rows in enumerate(batches):
        for _ in range(2):  # a repeated batch counts once
            table.upsert(spark.createDataFrame(rows, schema), batch)
    assert {tuple(r) for r in table.read().collect()} == {("a", 1, 5), ("b", 3, 2), ("c", 2, 1)}
    assert [r[0] for r in table.read(F.col("k") == "b").collect()] == ["b"]
