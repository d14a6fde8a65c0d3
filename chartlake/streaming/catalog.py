"""Registry of streaming jobs, which read from an inbox with one subdirectory per table."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from chartlake import schemas
from chartlake.sources.warehouse import Warehouse
from chartlake.streaming import conditions, ingest, measurements
from chartlake.streaming.jobs import StreamJob, read_inbox

StreamJobFactory = Callable[
    [Warehouse, Callable[[str], DataFrame], datetime], StreamJob
]

STREAM_JOBS: dict[str, StreamJobFactory] = {
    "ingest_bundles": lambda wh, read, _: ingest.ingest_bundles(
        wh, read("bundle_files")
    ),
    "ingest_quality": lambda wh, read, _: ingest.ingest_quality(
        wh, read("bundle_files")
    ),
    "current_conditions": lambda wh, read, _: conditions.current_conditions(
        wh, read("conditions")
    ),
    "daily_vitals": lambda wh, read, _: measurements.daily_vitals(
        wh, read("observations")
    ),
    "latest_vitals": lambda wh, read, _: measurements.latest_vitals(
        wh, read("observations")
    ),
    "visit_sessions": lambda wh, read, _: measurements.visit_sessions(
        wh, read("observations")
    ),
    "lab_alerts": lambda wh, read, _: measurements.lab_alerts(
        wh, read("staged_records"), history=wh["observations"]
    ),
    "risk_tiers": lambda wh, read, as_of: conditions.risk_tiers(
        wh, read("patients"), read("conditions"), as_of
    ),
}


def build_job(
    name: str, warehouse: Warehouse, inbox: str, as_of: datetime
) -> StreamJob:
    def read_stream(table: str) -> DataFrame:
        return read_inbox(
            warehouse.spark, f"{inbox}/{table}", schemas.INPUT_TABLES[table]
        )

    return STREAM_JOBS[name](warehouse, read_stream, as_of)
