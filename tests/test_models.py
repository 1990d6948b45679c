"""Fits of the supervised models run in as many tasks as their rows call for."""

import re
from types import SimpleNamespace

from pyspark.sql import functions as F

from rangewise.operators import models
from rangewise.plans import modeling


def test_small_training_tables_are_fitted_in_one_task(spark):
    rows = spark.range(100, numPartitions=8)
    assert models.in_few_tasks(rows, 100).rdd.getNumPartitions() == 1
    assert models.in_few_tasks(rows, 2 * models.ROWS_PER_TASK + 1).rdd.getNumPartitions() == 3
    assert models.in_few_tasks(rows, 100 * models.ROWS_PER_TASK).rdd.getNumPartitions() == 8
    assert models.in_few_tasks(rows, 100).count() == 100


def test_a_rolling_fit_reads_only_the_rows_of_its_window(spark, monkeypatch, capsys):
    columns = [F.rand(n).alias(c) for n, c in enumerate([*models.MONDAY_FEATURES, "total_range"])]
    monday = F.expr("date_add(date'2020-01-06', cast(7 * id as int))").alias("mon_date")
    table = spark.range(60).select(F.lit("A").alias("symbol"), F.lit(1).alias("week_num"), monday, *columns)
    monkeypatch.setattr(modeling, "Inputs", lambda spark, data_dir: SimpleNamespace(spark=spark, features=table))
    errors = models.errors
    monkeypatch.setattr(models, "errors", lambda predicted, target: predicted.explain() or errors(predicted, target))
    modeling.rolling_evaluation(spark, "", step_weeks=26)
    plans = capsys.readouterr().out
    assert len(re.findall(r"PartitionFilters: \[[^\]]*window#", plans)) == plans.count("== Physical Plan ==") == 2
