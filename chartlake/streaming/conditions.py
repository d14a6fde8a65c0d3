"""Streaming jobs that process incoming condition and patient records."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from chartlake import schemas
from chartlake.functions.clinical import DEFAULT_RISK_RULES, RiskRules, is_living
from chartlake.operators.cohorts import current_patients
from chartlake.operators.joins import broadcast_if_small
from chartlake.operators.versions import latest_rows
from chartlake.session import checkpoint, run_in_parallel
from chartlake.sources.keyed_table import KeyedTable
from chartlake.sources.table import MicroBatch
from chartlake.sources.warehouse import Warehouse
from chartlake.streaming.jobs import StreamJob, for_each_batch, build_upsert_job

RISK_TIERS_SCHEMA = schemas.schema(
    patient_id=schemas.STRING,
    age=schemas.INT,
    condition_count=schemas.LONG,
    risk_tier=schemas.STRING,
)


def current_conditions(warehouse: Warehouse, conditions: DataFrame) -> StreamJob:
    """Maintain the most recently loaded row for each condition, regardless of arrival order."""
    return build_upsert_job(
        latest_rows(conditions), warehouse, "current_conditions", ["condition_id"]
    )


def risk_tiers(
    warehouse: Warehouse,
    patients: DataFrame,
    conditions: DataFrame,
    as_of: datetime,
    rules: RiskRules = DEFAULT_RISK_RULES,
) -> StreamJob:
    """Maintain each living patient's risk tier, counting only the latest load of each condition.

    A reload can resolve a condition or reassign it to another patient, and streaming aggregations
    do not support retractions. The latest rows are therefore kept in state tables, with conditions
    keyed both by ID and by patient. Each micro-batch reads and recomputes only the buckets of the
    affected patients.
    """

    def get_state_table(name: str, source_table: str, *keys: str) -> KeyedTable:
        return KeyedTable(
            warehouse, f"risk_tier_{name}", schemas.CLINICAL_TABLES[source_table], keys
        )

    patients_by_id = get_state_table("patients", "patients", "patient_id")
    conditions_by_id = get_state_table("conditions", "conditions", "condition_id")
    conditions_by_patient = get_state_table(
        "holdings", "conditions", "patient_id", "condition_id"
    )
    tiers_table = KeyedTable(warehouse, "risk_tiers", RISK_TIERS_SCHEMA, ["patient_id"])
    combined_df = patients.selectExpr("struct(*) AS patients").unionByName(
        conditions.selectExpr("struct(*) AS conditions"), allowMissingColumns=True
    )

    def update_tiers(batch_df: DataFrame, batch: MicroBatch) -> None:
        _, new_patients = _latest_before_and_after_batch(
            patients_by_id, batch_df, "patients"
        )
        old_conditions, new_conditions = _latest_before_and_after_batch(
            conditions_by_id, batch_df, "conditions"
        )
        reassigned_conditions = old_conditions.join(
            new_conditions, ["patient_id", "condition_id"], "anti"
        )
        condition_changes = new_conditions.withColumn(
            "is_deleted", lit(False)
        ).unionByName(reassigned_conditions.withColumn("is_deleted", lit(True)))
        changes = {
            patients_by_id: new_patients,
            conditions_by_patient: condition_changes,
        }
        run_in_parallel(
            warehouse.spark, lambda table: table.merge(changes[table], batch), changes
        )

        affected_ids = _distinct_id_lookup(
            condition_changes.unionByName(new_patients, allowMissingColumns=True),
            "patient_id",
        )
        current_df = current_patients(
            patients_by_id.read(affected_ids),
            conditions_by_patient.read(affected_ids),
            as_of,
        )
        tier_columns = {"risk_tier": rules.tier(), "is_deleted": ~is_living()}
        tiers_table.merge(current_df.withColumns(tier_columns), batch)
        # Merge last so that a replay of this batch still sees each condition's previous patient.
        conditions_by_id.merge(new_conditions, batch)

    return StreamJob(
        for_each_batch(combined_df, warehouse, "risk_tiers", update_tiers),
        tiers_table.read,
    )


def _latest_before_and_after_batch(
    state: KeyedTable, batch_df: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Return the latest row per incoming ID of table `name`, before and after applying the batch."""
    incoming_df = batch_df.filter(f"{name} IS NOT NULL").select(f"{name}.*")
    existing_df = state.read(_distinct_id_lookup(incoming_df, schemas.id_column(name)))
    return existing_df, checkpoint(latest_rows(existing_df.unionByName(incoming_df)))


def _distinct_id_lookup(df: DataFrame, id_column: str) -> DataFrame:
    return broadcast_if_small(df.select(id_column).distinct())
