"""Access to the warehouse tables that loads write to, stored under one root directory."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartlake import schemas
from chartlake.operators.runs import apply_completions
from chartlake.session import configure, run_in_parallel, new_scratch_path
from chartlake.sources.storage import Folder
from chartlake.sources.table import VERSIONS_DIR, BucketSpec, Table

RUN_BUCKETS = 16

_AUXILIARY_SCHEMAS = {
    "qc_summary": schemas.QC_SUMMARY,
    "quarantine": schemas.QUARANTINE,
    "file_outcomes": schemas.FILE_OUTCOMES,
    "refused_records": schemas.REJECTED_RECORDS,
}
_SCHEMAS = schemas.INPUT_TABLES | _AUXILIARY_SCHEMAS
_COMMON_FILTER_COLUMNS = {
    "conditions": ("clinical_status",),
    "observations": ("category", "code"),
}


class Warehouse:
    """Clinical tables bucketed by `run_id`, plus the run ledger, quality and quarantine tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, **tables: DataFrame) -> "Warehouse":
        """Create a warehouse in shared scratch storage, populated with copies of `tables`."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        warehouse.append(tables)
        return warehouse

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return a table by name. `schema` is required for non-standard tables."""
        path = f"{self.root}/{name}"
        schema = _SCHEMAS[name] if schema is None else schema
        if name in schemas.CLINICAL_TABLES:
            buckets = BucketSpec(
                "run_id", RUN_BUCKETS, (*_COMMON_FILTER_COLUMNS.get(name, ()), "run_id")
            )
            return Table(
                self.spark, path, schema, buckets, optional=schemas.SOURCE_METADATA
            )
        return Table(self.spark, path, schema)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read().drop(*schemas.SOURCE_METADATA.names)

    def clinical(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in schemas.CLINICAL_TABLES}

    def ledger(self) -> DataFrame:
        """Return one row per load run, with its current status and counts."""
        return apply_completions(self["load_runs"], self["run_completions"])

    def register_views(self) -> None:
        """Register the current snapshots of the standard tables as temporary views."""
        tables = {
            name: self[name] for name in (*schemas.CLINICAL_TABLES, *_AUXILIARY_SCHEMAS)
        }
        for name, df in (tables | {"load_runs": self.ledger()}).items():
            df.createOrReplaceTempView(name)

    def append(
        self, tables: Mapping[str, DataFrame], shuffle: bool = True
    ) -> dict[str, int]:
        """Append to multiple tables in parallel and return the number of rows written to each."""
        return run_in_parallel(
            self.spark,
            lambda name: self.table(name).append(tables[name], None, shuffle),
            tables,
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the derived table `name` with `df` and return the stored result."""
        table = self.table(name, df.schema.toNullable())
        table.replace(df)
        return table.read()

    def unused_folders(self) -> Iterator[str]:
        """Yield the data paths that no table references. Only reliable while no job is writing."""
        root = Folder(self.spark, self.root)
        for name in root.names_in("."):
            if root.exists(f"{name}/{VERSIONS_DIR}"):
                yield from self.table(name, StructType()).unused_folders()
