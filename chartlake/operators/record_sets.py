"""Operations on record sets, which map each clinical table name to a DataFrame."""

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

RecordSet = Mapping[str, DataFrame]


def stamp_lineage(
    records: RecordSet, run_id: str | Column, loaded_at: datetime
) -> dict[str, DataFrame]:
    """Set `run_id` and `loaded_at` on every row, overwriting any values from the source."""
    lineage = {"run_id": lit(run_id), "loaded_at": lit(loaded_at)}
    return {table: df.withColumns(lineage) for table, df in records.items()}


def merge_record_sets(record_sets: Iterable[RecordSet]) -> dict[str, DataFrame]:
    """Union record sets by table, keeping duplicates. A record set may omit tables."""
    merged: dict[str, DataFrame] = {}
    for records in record_sets:
        for table, df in records.items():
            merged[table] = merged[table].unionByName(df) if table in merged else df
    return merged


def summarize_tables(
    records: RecordSet, summarize: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """Union per-table summaries with a leading `table_name` column. Missing columns are null."""
    summaries = (
        summarize(table, df).select(lit(table).alias("table_name"), "*")
        for table, df in records.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), summaries)


def table_counts(records: RecordSet) -> DataFrame:
    """Count the rows in each table."""
    return summarize_tables(
        records, lambda _, df: df.selectExpr("count(*) AS row_count")
    )
