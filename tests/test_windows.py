from helpers import assert_frames_match, duck

from rangewise.plans import bars
from rangewise.plans.reference_sql import reference_sql


def test_clean_price_bars_match_reference(spark, data_dir):
    got = bars.ingest_price_bars(spark, data_dir).toPandas()
    ref = duck(data_dir, reference_sql("ingest_price_bars"))
    assert_frames_match(got, ref, ["symbol", "ts"])


def test_clean_vix_bars_match_reference(spark, data_dir):
    got = bars.ingest_vol_bars(spark, data_dir).toPandas()
    ref = duck(data_dir, reference_sql("ingest_vol_bars"))
    assert_frames_match(got, ref, ["vol_symbol", "ts"])


def test_expiry_windows_match_reference(spark, data_dir):
    got = bars.expiry_windows(spark, data_dir).toPandas()
    ref = duck(data_dir, reference_sql("expiry_windows"))
    assert_frames_match(got, ref, ["symbol", "week_num", "mon_date"])
