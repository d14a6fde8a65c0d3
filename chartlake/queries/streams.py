"""Queries that run the streaming jobs by replaying the snapshot out of order and with restarts."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartlake.queries import AS_OF
from chartlake.sources.dataset import Dataset, ensure_parallelism
from chartlake.sources.warehouse import Warehouse
from chartlake.streaming import conditions, ingest, measurements
from chartlake.streaming.jobs import StreamJob
from chartlake.streaming.replay import replay

_READING_COLUMNS = (
    "observation_id",
    "code",
    "category",
    "value_quantity",
    "value_unit",
    "effective_date",
)


def _replay_job(job: Callable[..., StreamJob], **tables: DataFrame) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    return replay(job, Warehouse.scratch(spark), **tables)


def stream_ingest_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bundle files exactly once as they arrive and return each file's outcome."""
    return _replay_job(
        ingest.ingest_bundles,
        files=ensure_parallelism(Dataset(spark, data_dir)["bundle_files"]),
    )


def stream_ingest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly volume, failures and success rate per delivery as files arrive."""
    return _replay_job(
        ingest.ingest_quality,
        files=ensure_parallelism(Dataset(spark, data_dir)["bundle_files"]),
    )


def stream_upsert_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reloads and status changes into a table of current conditions."""
    dataset = Dataset(spark, data_dir)
    return _replay_job(conditions.current_conditions, conditions=dataset["conditions"])


def stream_risk_tiers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Update risk tiers on condition onset or resolution and on patient registration or death."""
    dataset = Dataset(spark, data_dir)
    job = partial(conditions.risk_tiers, as_of=as_of)
    return _replay_job(
        job, patients=dataset["patients"], conditions=dataset["conditions"]
    )


def stream_daily_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics per vital sign from a stream with duplicate and late readings."""
    readings = Dataset(spark, data_dir)["observations"].select(*_READING_COLUMNS)
    return _replay_job(measurements.daily_vitals, observations=readings)


def stream_latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each patient's latest vital signs by event time as readings arrive out of order."""
    readings = Dataset(spark, data_dir)["observations"].select(
        *_READING_COLUMNS, "patient_id", "loaded_at"
    )
    return _replay_job(measurements.latest_vitals, observations=readings)


def stream_lab_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming lab result that is abnormal against historical baselines."""
    dataset = Dataset(spark, data_dir)
    job = partial(measurements.lab_alerts, history=dataset["observations"])
    return _replay_job(job, staged=dataset["staged_records"])


def stream_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a stream of observations into visits using a six-hour gap."""
    events = Dataset(spark, data_dir)["observations"][
        "patient_id", "category", "effective_date"
    ]
    return _replay_job(measurements.visit_sessions, observations=events)
