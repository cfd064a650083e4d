"""The scheduler's log of job run attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Job names and the success outcome, as logged by the scheduler.
DIMENSION_LOAD = "dimension_load"
SLOT_ALERT = "slot_alert"
SUCCESS = "success"


def filter_successful_runs(job_runs_df: DataFrame, job_name: str) -> DataFrame:
    """Return the successful attempts of the given job."""
    return job_runs_df.filter((col("job") == job_name) & (col("outcome") == SUCCESS))
