"""Files that arrive in great number, some of them twice, for the jobs that keep indicators current."""

from datetime import datetime
from indikit.streaming import jobs


def test_score_file_read_twice_in_one_batch_counts_once(spark, tmp_path):
    regions = spark.createDataFrame([("BU1", "Dorp", "GM1", "Stad", "Noord-Heuvelland", jobs.FOCUS_PROVINCE, 1)], jobs.NBHD_REGIONS_SCHEMA)
    fixes = spark.createDataFrame([], jobs.CODE_FIXES_SCHEMA)
    for value in (4.0, 5.0):  # delivered again with a corrected score
        spark.createDataFrame([("a.csv", "BU1", 2020, value, value, value)], jobs.SCORE_ROWS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    jobs.run_score_files(spark, f"{tmp_path}/in", fixes, regions, f"{tmp_path}/out", f"{tmp_path}/ckpt", years=(2020,))
    assert [(x.lbm_sum, x.lbm_n) for x in spark.read.parquet(f"{tmp_path}/out").collect()] == [(5.0, 1)]
