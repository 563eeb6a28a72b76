"""Registry of streaming jobs by mode name, and the entry point for running them."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.streaming import backfill, events, orders, reports
from ordersieve.streaming.runner import StreamJob, StreamSettings

MODES: dict[str, type[StreamJob]] = {
    job_class.mode: job_class
    for job_class in (
        events.InspectStream,
        events.AppendStream,
        backfill.BackfillStream,
        reports.UpdateReportStream,
        reports.CompleteReportStream,
        reports.ApproximateReportStream,
        reports.HourlyQualityStream,
        events.DeadLetterStream,
        events.DistinctEventStream,
        events.CustomerCheckStream,
        orders.LatestOrderStream,
        orders.CurrentReportStream,
        orders.PaymentWaitStream,
    )
}


def run_stream_job(
    spark: SparkSession,
    mode: str,
    settings: StreamSettings,
    once: bool = False,
    customers: DataFrame | None = None,
) -> StreamJob:
    """Run the job for `mode` until it is stopped or, with `once`, until the backlog is consumed.

    `customers` is required only for the customer-check mode.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; choose from {', '.join(MODES)}")
    if MODES[mode] is not events.CustomerCheckStream:
        job = MODES[mode](spark, settings)
    elif customers is None:
        raise ValueError(f"mode {mode} needs the customers")
    else:
        job = events.CustomerCheckStream(spark, settings, customers)
    query = job.start(once)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    job.after_run()
    return job
