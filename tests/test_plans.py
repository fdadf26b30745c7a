"""Physical plan checks: no Python evaluation, no nested-loop or cartesian joins, filters reach the scan."""

import pytest

from scdflow.operators import validation
from scdflow.plans import dimension_jobs, log_jobs, merge_jobs, producer_jobs
from scdflow.sources.tables import read_table

JOBS = [
    log_jobs.parse_change_records,
    log_jobs.quarantine_bad_messages,
    log_jobs.hot_email_report,
    log_jobs.daily_registrations,
    log_jobs.rank_batch_versions,
    log_jobs.record_field_profile,
    log_jobs.producer_retries,
    log_jobs.late_timestamps,
    log_jobs.offset_gaps,
    log_jobs.consumer_lag,
    log_jobs.topic_scan_from_offset,
    dimension_jobs.customer_history,
    dimension_jobs.dim_integrity_check,
    dimension_jobs.dim_top_versioned_keys,
    dimension_jobs.new_prospects,
    merge_jobs.scd2_late_arrivals,
    merge_jobs.scd2_replay,
    merge_jobs.superseded_rows,
    producer_jobs.resample_changes,
    producer_jobs.mix_change_feed,
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm_without_pairing_rows(spark, data_root, job):
    plan = executed_plan(job(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_one_day_reaches_the_scan_as_a_timestamp_range(spark, data_root):
    log = read_table(spark, f"{data_root}/sf0.001", "crm_topic")
    batch = merge_jobs.day_batch(validation.valid_records(merge_jobs.day_messages(log, "2026-02-01")), "2026-02-01")
    scan = [line for line in executed_plan(batch).split("\n") if "FileScan" in line][0]
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in scan
    assert "key" not in scan.split("ReadSchema:")[1]


def test_offset_scan_pushes_topic_and_partition(spark, data_root):
    plan = executed_plan(log_jobs.topic_scan_from_offset(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(topic,crm.clientes.cadastro), EqualTo(partition,1)" in plan
