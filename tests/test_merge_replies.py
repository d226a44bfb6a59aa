"""Merging coding replies into the log table."""

from themelens.plans.coding import merge_coding_replies_job


def test_a_second_run_appends_no_reply_again(spark, small_dir, scratch):
    def rows(df):
        return sorted(map(repr, df.collect()))

    first = rows(merge_coding_replies_job(spark, small_dir, scratch))
    appended = rows(spark.read.parquet(f"{scratch}/reply_records"))
    assert appended
    assert rows(merge_coding_replies_job(spark, small_dir, scratch)) == first
    assert rows(spark.read.parquet(f"{scratch}/reply_records")) == appended
