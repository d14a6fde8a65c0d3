"""Queries for validating, loading, merging, compacting and exporting flat records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, size

from chartlake import schemas
from chartlake.operators import conform, extracts, record_sets, runs, versions
from chartlake.plans import load, maintenance, reports
from chartlake.plans.load import TableNotEmptyError, WriteMode
from chartlake.queries import AS_OF
from chartlake.session import create_local_df, new_scratch_path
from chartlake.sources.dataset import Dataset, ensure_parallelism
from chartlake.sources.warehouse import Warehouse


def _read_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(Dataset(spark, data_dir)["staged_records"])


def _summarize_stored_runs(warehouse: Warehouse) -> DataFrame:
    return record_sets.summarize_tables(
        warehouse.clinical(),
        lambda table, df: df.groupBy("run_id").agg(
            count("*").alias("row_count"),
            count_distinct(schemas.id_column(table)).alias("id_count"),
            F.max("loaded_at").alias("last_loaded_at"),
        ),
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema violations (missing or mistyped values) in the staged records."""
    return conform.find_schema_violations(_read_staged_records(spark, data_dir))


def stamp_lineage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Preview the lineage columns (run ID and load time) for the records in valid batches."""
    return record_sets.summarize_tables(
        load.prepare_valid_batches(_read_staged_records(spark, data_dir), as_of),
        lambda table, df: df.selectExpr(
            f"{schemas.id_column(table)} AS resource_id",
            "patient_id",
            *schemas.LINEAGE_COLUMNS,
        ),
    )


def merge_record_sets(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Union the stored records with the valid staged batches, without deduplicating."""
    staged = load.prepare_valid_batches(_read_staged_records(spark, data_dir), as_of)
    merged = record_sets.merge_record_sets(
        [Dataset(spark, data_dir).clinical(), staged]
    )
    return record_sets.summarize_tables(merged, lambda _, df: df)


def ingest_flat_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staged batch as a tracked run and return its stored and rejected record counts."""
    warehouse = Warehouse.scratch(spark)
    outcomes = load.load_batches(
        warehouse, _read_staged_records(spark, data_dir), str(data_dir)
    )
    rejected_counts = (
        warehouse["refused_records"]
        .groupBy("run_id")
        .agg(count("*").alias("records"), F.sum(size("problems")).alias("problems"))
    )
    return (
        outcomes.join(runs.count_stored_rows(warehouse.clinical()), "run_id", "left")
        .join(rejected_counts, "run_id", "left")
        .selectExpr(
            "batch_id",
            "run_id",
            "status",
            *(f"{table}_loaded" for table in schemas.CLINICAL_TABLES),
            "error_message",
            f"coalesce({' + '.join(schemas.CLINICAL_TABLES)}, 0) AS rows_stored",
            "coalesce(records, 0) AS records_refused",
            "coalesce(problems, 0) AS problem_count",
        )
    )


def sink_append(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append the valid staged batches to the clinical tables and return row counts per run."""
    warehouse = Warehouse.scratch(spark, **Dataset(spark, data_dir).clinical())
    load.load_tables(
        warehouse,
        load.prepare_valid_batches(_read_staged_records(spark, data_dir), as_of),
    )
    return _summarize_stored_runs(warehouse)


def sink_truncate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Overwrite all clinical tables with the valid staged batches, then reload only patients."""
    warehouse = Warehouse.scratch(spark, **Dataset(spark, data_dir).clinical())
    records = conform.filter_valid_batches(_read_staged_records(spark, data_dir))
    reloads = {
        "reload_all": records,
        "reload_patients": {"patients": records["patients"]},
    }
    for run_id, tables in reloads.items():
        with_lineage = record_sets.stamp_lineage(tables, run_id, as_of)
        load.load_tables(warehouse, with_lineage, WriteMode.TRUNCATE)
    return _summarize_stored_runs(warehouse).drop("last_loaded_at")


def sink_if_empty(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run two `IF_EMPTY` loads on a patients-only warehouse and return each table's outcomes."""
    warehouse = Warehouse.scratch(spark, patients=Dataset(spark, data_dir)["patients"])
    for table in schemas.CLINICAL_TABLES:
        warehouse.table(table).create()
    records = conform.filter_valid_batches(_read_staged_records(spark, data_dir))

    def attempt_load(attempt: int) -> DataFrame:
        with_lineage = record_sets.stamp_lineage(
            records, f"first_load_{attempt}", as_of
        )
        try:
            load_results = load.load_tables(warehouse, with_lineage, WriteMode.IF_EMPTY)
        except TableNotEmptyError as error:
            load_results = error.loads
        report = create_local_df(
            spark,
            [(attempt, table, *outcome) for table, outcome in load_results.items()],
            "attempt int, table_name string, outcome string, rows_written bigint",
        )
        counts_after = record_sets.table_counts(warehouse.clinical())
        return report.join(counts_after, "table_name").selectExpr(
            *report.columns, "row_count AS rows_after"
        )

    return attempt_load(1).union(attempt_load(2))


def upsert_observations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the valid staged observations by ID and return the updated table."""
    warehouse = Warehouse.scratch(
        spark, observations=Dataset(spark, data_dir)["observations"]
    )
    records = conform.filter_valid_batches(_read_staged_records(spark, data_dir))
    with_lineage = record_sets.stamp_lineage(records, "merge", as_of)
    load.upsert(warehouse, "observations", with_lineage["observations"])
    return warehouse["observations"]


def compact_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the clinical tables to the latest load per ID and count the removed rows."""
    return maintenance.compact(
        Warehouse.scratch(spark), Dataset(spark, data_dir).clinical()
    )


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a versioned patient table for point-in-time queries."""
    history = versions.patient_history(Dataset(spark, data_dir)["patients"])
    return Warehouse.scratch(spark).publish("patient_history", history)


def export_flat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clinical tables as JSON Lines and read back the exported observations."""
    tables = Dataset(spark, data_dir).clinical()
    return load.export_tables(tables, new_scratch_path(spark, "export"))["observations"]


def export_patient_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each patient's current records as paginated bundles for downstream ingestion."""
    pages = extracts.build_patient_bundles(Dataset(spark, data_dir).clinical())
    return Warehouse.scratch(spark).publish("patient_bundles", pages)


def pseudonymized_extract(
    spark: SparkSession, data_dir: str, secret: str = "study-1"
) -> DataFrame:
    """Preview a pseudonymized, date-shifted research extract. The default secret is an example."""
    tables = Dataset(spark, data_dir).clinical()
    projections = {
        "patients": ("birth_date AS start_date", "deceased_date AS end_date"),
        "conditions": (
            "onset_date AS start_date",
            "abatement_date AS end_date",
            "code",
        ),
        "observations": (
            "date(effective_date) AS start_date",
            "code",
            "value_quantity",
        ),
    }
    return record_sets.summarize_tables(
        reports.publish_extract(tables, Warehouse.scratch(spark), secret),
        lambda table, df: df.selectExpr(
            f"{schemas.id_column(table)} AS record_key",
            "patient_id AS patient_key",
            *projections[table],
        ),
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each clinical table, or zero if the table does not exist."""
    dataset = Dataset(spark, data_dir)
    return record_sets.table_counts(
        {table: dataset.or_empty(table) for table in schemas.CLINICAL_TABLES}
    )
