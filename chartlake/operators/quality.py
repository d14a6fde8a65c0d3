"""Data quality checks for the clinical tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from chartlake import schemas
from chartlake.functions.clinical import (
    LABORATORY,
    MIN_BASELINE_ROWS,
    TEMPORARY_ID_PREFIX,
)
from chartlake.operators.labs import with_patient_columns
from chartlake.operators.record_sets import RecordSet, summarize_tables
from chartlake.operators.running import RunningAggregate, with_running_aggregates
from chartlake.operators.selections import numeric_observations

TIMELINE_RULES = {
    "before_birth": "day < birth_date",
    "after_death": "day > deceased_date",
    "after_load": "day > to_date(loaded_at)",
    "ends_before_start": "last_day < day",
}


def orphan_facts(
    patients: DataFrame, conditions: DataFrame, observations: DataFrame
) -> DataFrame:
    """Find patient IDs referenced by facts but missing from `patients`, with the likely cause."""
    facts = summarize_tables(
        {"conditions": conditions, "observations": observations},
        lambda _, rows: rows.select("patient_id", *schemas.LINEAGE_COLUMNS),
    )
    known_ids = patients.select("patient_id").distinct()
    known_urns = known_ids.selectExpr(
        f"concat('{TEMPORARY_ID_PREFIX}', patient_id) AS patient_id",
        "true AS is_known_urn",
    )
    cause_sql = """CASE
        WHEN is_known_urn THEN 'urn_reference'
        WHEN patient_id = '' THEN 'empty'
        ELSE 'unknown_patient' END"""
    return (
        facts.groupBy("table_name", "patient_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("run_id").alias("run_count"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
        .join(known_ids, "patient_id", "anti")
        .join(known_urns, "patient_id", "left")
        .selectExpr(
            "table_name",
            "patient_id",
            "row_count",
            "run_count",
            "first_loaded_at",
            f"{cause_sql} AS cause",
        )
    )


def _table_completeness(table: str, rows: DataFrame) -> DataFrame:
    # Unpivot into one value column per data type; casting values to strings is much slower.
    fields = schemas.record_fields(table)
    dtypes = list(dict.fromkeys(field.dataType.simpleString() for field in fields))
    value_columns = [f"{dtype}_value" for dtype in dtypes]
    stack_args = ", ".join(
        f"'{field.name}', "
        + ", ".join(
            field.name if field.dataType.simpleString() == t else "NULL" for t in dtypes
        )
        for field in fields
    )
    is_null = " AND ".join(f"{column} IS NULL" for column in value_columns)
    return (
        rows.selectExpr(
            "run_id",
            f"stack({len(fields)}, {stack_args}) AS (column_name, {', '.join(value_columns)})",
        )
        .groupBy("run_id", "column_name", *value_columns)
        .count()
        .groupBy("run_id", "column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr(f"sum(if({is_null}, count, 0)) AS null_count"),
            expr("sum(if(string_value = '', count, 0)) AS empty_count"),
            expr(f"count_if(NOT ({is_null})) AS distinct_count"),
        )
    )


def column_completeness(tables: RecordSet) -> DataFrame:
    """Compute null, empty-string and exact distinct counts for each column, per table and run."""
    filled_pct = expr("100D * (row_count - null_count - empty_count) / row_count")
    return summarize_tables(tables, _table_completeness).withColumn(
        "filled_pct", filled_pct
    )


def timeline_violations(
    patients: DataFrame, conditions: DataFrame, observations: DataFrame
) -> DataFrame:
    """Count the fact rows that violate `TIMELINE_RULES`, per resource and rule."""
    date_exprs = {
        "conditions": ("onset_date AS day", "abatement_date AS last_day"),
        "observations": ("to_date(effective_date) AS day", "date(NULL) AS last_day"),
    }
    facts = summarize_tables(
        {"conditions": conditions, "observations": observations},
        lambda table, rows: rows.selectExpr(
            f"{schemas.id_column(table)} AS resource_id",
            "patient_id",
            "loaded_at",
            *date_exprs[table],
        ),
    )
    checks = ", ".join(
        f"if({predicate}, '{rule}', NULL)" for rule, predicate in TIMELINE_RULES.items()
    )
    return (
        with_patient_columns(facts, patients, "birth_date", "deceased_date")
        .filter(" OR ".join(TIMELINE_RULES.values()))
        .withColumn("rule", expr(f"explode(array({checks}))"))
        .filter("rule IS NOT NULL")
        .groupBy("table_name", "resource_id", "patient_id", "rule")
        .agg(count("*").alias("row_count"))
    )


def code_dictionary(conditions: DataFrame, observations: DataFrame) -> DataFrame:
    """Summarize each code's usage, with the distinct count and mode of its names and units."""
    facets = summarize_tables(
        {
            "conditions": conditions.withColumn("value_unit", lit(None).cast("string")),
            "observations": observations,
        },
        lambda _, rows: rows.filter("code IS NOT NULL").unpivot(
            "code", ["patient_id", "code_display", "value_unit"], "facet", "value"
        ),
    )
    value_counts = (
        facets.filter("value IS NOT NULL")
        .groupBy("table_name", "code", "facet", "value")
        .agg(count("*").alias("uses"))
    )

    def aggregate_facet(facet: str, aggregate: str) -> str:
        return f"({aggregate} FILTER (WHERE facet = '{facet}'))"

    mode_sql = "min(struct(-uses AS rank, value))"
    return value_counts.groupBy("table_name", "code").agg(
        expr(f"{aggregate_facet('patient_id', 'sum(uses)')} AS row_count"),
        expr(f"{aggregate_facet('patient_id', 'count(*)')} AS patient_count"),
        expr(f"{aggregate_facet('code_display', 'count(*)')} AS display_count"),
        expr(f"{aggregate_facet('value_unit', 'count(*)')} AS unit_count"),
        expr(f"{aggregate_facet('code_display', mode_sql)}.value AS preferred_display"),
        expr(f"{aggregate_facet('value_unit', mode_sql)}.value AS preferred_unit"),
    )


def run_value_drift(
    observations: DataFrame, min_rows: int = MIN_BASELINE_ROWS
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance of each run's lab values from the population.

    A run's empirical CDF only steps at its own values, so the maximum difference occurs at or just
    below one of them. The CDFs are therefore compared only at the values present in that run.
    """
    lab_keys = ["code", "value_unit"]
    histogram = (
        numeric_observations(observations, LABORATORY)
        .filter("code IS NOT NULL")
        .groupBy(*lab_keys, col("value_quantity").alias("value"), "run_id")
        .agg(count("*").alias("copies"))
    )
    aggregates = {
        "below": RunningAggregate("sum", "copies"),
        "total": RunningAggregate("sum", "copies", "all"),
    }
    cdf_bounds = {"under": expr("coalesce(below, 0) / total")}
    cdf_bounds["up_to"] = expr("(coalesce(below, 0) + copies) / total")
    # Each (lab test, value) window partition has at most one row per run.
    value_window = Window.partitionBy(*lab_keys, "value")
    population_cdf = (
        with_running_aggregates(histogram, lab_keys, ["value", "run_id"], **aggregates)
        .filter(col("total") >= min_rows)
        .select(
            *histogram.columns,
            F.min(cdf_bounds["under"]).over(value_window).alias("all_under"),
            F.max(cdf_bounds["up_to"]).over(value_window).alias("all_up_to"),
        )
    )
    run_stats = (
        with_running_aggregates(
            population_cdf, [*lab_keys, "run_id"], ["value"], **aggregates
        )
        .withColumns(cdf_bounds)
        .groupBy("run_id", *lab_keys)
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(copies * value) AS value_sum"),
            expr(
                "max(greatest(abs(under - all_under), abs(up_to - all_up_to))) AS gap"
            ),
        )
    )
    lab_window = Window.partitionBy(*lab_keys)
    population_mean = F.sum("value_sum").over(lab_window) / F.sum("row_count").over(
        lab_window
    )
    return run_stats.select(
        "run_id",
        *lab_keys,
        "row_count",
        expr("value_sum / row_count AS run_mean"),
        population_mean.alias("population_mean"),
        col("gap").alias("distribution_gap"),
    )
