"""What the account's events tell about refresh runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homelake.operators.filters import FAILURE_DETAIL_TYPE, FAILURE_SOURCE

JOB_SOURCE = "aws.glue"
JOB_DETAIL_TYPE = "Glue Job State Change"
FAILED_JOB_STATES = ("FAILED", "TIMEOUT", "STOPPED")


def refresh_run_report(events: DataFrame) -> DataFrame:
    """One row per account and workflow execution.

    ``started_at`` and ``last_event_at`` span its status and job events;
    ``status`` is the last one reported (of equally late ones the alphabetically
    last); ``jobs_succeeded`` counts the names of jobs that succeeded;
    ``failed_job`` and ``error`` are those of the first job failure (of equally
    early ones the first by name, then by error).

    Every column is a minimum, a maximum or a distinct count, so events that arrive
    twice or out of order change nothing.  Events without an execution are ignored.
    """
    status = (F.col("source") == FAILURE_SOURCE) & (F.col("detail_type") == FAILURE_DETAIL_TYPE)
    job = (F.col("source") == JOB_SOURCE) & (F.col("detail_type") == JOB_DETAIL_TYPE)
    name, error = F.col("detail.name"), F.col("detail.error")
    failure = F.struct("event_time", name.isNull(), name.alias("name"), error.isNull(), error.alias("error"))
    told = events.where((status | job) & F.col("detail.execution_id").isNotNull())
    report = told.groupBy("account", F.col("detail.execution_id").alias("execution_id")).agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("last_event_at"),
        F.max(F.when(status & F.col("detail.status").isNotNull(), F.struct("event_time", "detail.status"))).alias("last"),
        F.count_distinct(F.when(job & (F.col("detail.state") == "SUCCEEDED"), name)).alias("jobs_succeeded"),
        F.min(F.when(job & F.col("detail.state").isin(*FAILED_JOB_STATES), failure)).alias("first"),
    )
    return report.select(
        "account", "execution_id", "started_at", "last_event_at", F.col("last.status").alias("status"),
        "jobs_succeeded", F.col("first.name").alias("failed_job"), F.col("first.error").alias("error"),
    )
