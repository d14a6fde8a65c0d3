"""Record linkage for patient ids that belong to the same person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from chartlake.operators.graphs import connected_components
from chartlake.operators.joins import broadcast_if_small
from chartlake.session import checkpoint

LINK_COLUMNS = ("birth_date", "gender", "postal_code")


def link_duplicates(patients: DataFrame, on: Sequence[str] = LINK_COLUMNS) -> DataFrame:
    """Assign each patient id a `person_id`, the minimum id in its connected component.

    Two ids are linked if any of their rows match on all `on` columns, with no null or empty values.
    Each id gets an edge only to the minimum id with the same values. This yields the same
    components as linking all pairs, with one edge each even if millions share a placeholder value.
    """
    has_match_keys = " AND ".join(f"string({column}) <> ''" for column in on)
    candidates_df = patients.filter(has_match_keys).select("patient_id", *on)
    duplicate_keys_df = (
        candidates_df.groupBy(*on)
        .agg(
            F.min("patient_id").alias("least_id"),
            F.max("patient_id").alias("greatest_id"),
        )
        .filter("least_id < greatest_id")
        .drop("greatest_id")
    )
    edges_df = candidates_df.join(
        broadcast_if_small(duplicate_keys_df), list(on)
    ).select("patient_id", "least_id")

    components_df = checkpoint(
        connected_components(edges_df).toDF("patient_id", "component")
    )
    person_ids_df = components_df.groupBy("component").agg(
        F.min("patient_id").alias("person_id"), count("*").alias("id_count")
    )
    return (
        patients.select("patient_id")
        .distinct()
        .join(
            components_df.join(broadcast_if_small(person_ids_df), "component"),
            "patient_id",
            "left",
        )
        .selectExpr(
            "patient_id",
            "coalesce(person_id, patient_id) AS person_id",
            "coalesce(id_count, 1) AS id_count",
        )
    )
