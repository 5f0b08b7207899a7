"""Reports for job operators."""

from __future__ import annotations

import logging
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def publish(report_df: DataFrame, folder: str, name: str) -> int:
    """Write a report as JSON Lines to a new folder, log its path, and return its row count.

    Reports grow with the data, so the rows are written to storage and only the count is logged.
    """
    path = (
        f"{folder}/reports/{name}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid4().hex[:8]}"
    )
    observation = Observation()
    report_df.observe(observation, F.count("*").alias("rows")).write.json(
        path, ignoreNullFields=False, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )
    row_count = observation.get["rows"]
    log.info("%s: %d rows in %s", name, row_count, path)
    return row_count
