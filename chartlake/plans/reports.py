"""Jobs that publish the five standard reports and the research extracts."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from chartlake.operators import cohorts, extracts, labs, measurements, population
from chartlake.operators.record_sets import RecordSet
from chartlake.session import run_in_parallel
from chartlake.sources.warehouse import Warehouse

REPORTS: dict[str, Callable[[RecordSet, datetime], DataFrame]] = {
    "patient_demographics": lambda t, as_of: population.summarize_demographics(
        t["patients"], as_of
    ),
    "condition_prevalence": lambda t, as_of: population.condition_prevalence(
        t["patients"], t["conditions"], as_of
    ),
    "vital_signs_summary": lambda t, _: measurements.vital_signs_summary(
        t["observations"]
    ),
    "lab_results_abnormal": lambda t, _: labs.abnormal_results(t["observations"]),
    "patient_risk_cohort": lambda t, as_of: cohorts.risk_cohort(**t, as_of=as_of),
}


def publish_reports(warehouse: Warehouse, as_of: datetime) -> dict[str, DataFrame]:
    """Compute every report from the warehouse tables and overwrite its previous version."""
    tables = warehouse.clinical()
    return run_in_parallel(
        warehouse.spark,
        lambda name: warehouse.publish(name, REPORTS[name](tables, as_of)),
        REPORTS,
    )


def publish_extract(
    tables: RecordSet, destination: Warehouse, secret: str
) -> dict[str, DataFrame]:
    """Publish each table, pseudonymized, as `research_<table>` and return the stored copies."""

    def publish_table(name: str) -> DataFrame:
        extract = extracts.pseudonymize_table(name, tables[name], secret)
        return destination.publish(f"research_{name}", extract)

    return run_in_parallel(destination.spark, publish_table, tables)
