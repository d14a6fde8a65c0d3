"""Read-only access to a snapshot directory of `<table>.parquet` files, or to a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from chartlake import schemas
from chartlake.session import configure, create_local_df
from chartlake.sources.storage import Folder
from chartlake.sources.table import VERSIONS_DIR
from chartlake.sources.warehouse import Warehouse


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition input that is small on disk but expensive to parse so that it uses every core.

    Input with at least one partition per two cores, including any large input, is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )


class Dataset:
    """Reads tables with their declared schemas from a snapshot or warehouse directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self._folder = Folder(spark, str(folder))

    def __contains__(self, table: str) -> bool:
        return self._folder.exists(f"{table}.parquet") or self._in_warehouse(table)

    def __getitem__(self, table: str) -> DataFrame:
        if self._in_warehouse(table):
            warehouse = Warehouse(self.spark, self._folder.path)
            return warehouse.ledger() if table == "load_runs" else warehouse[table]
        reader = self.spark.read.schema(schemas.INPUT_TABLES[table])
        return reader.parquet(f"{self._folder.path}/{table}.parquet")

    def _in_warehouse(self, table: str) -> bool:
        return self._folder.exists(f"{table}/{VERSIONS_DIR}")

    def or_empty(self, table: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it does not exist."""
        return (
            self[table]
            if table in self
            else create_local_df(self.spark, [], schemas.INPUT_TABLES[table])
        )

    def clinical(self) -> dict[str, DataFrame]:
        return {table: self[table] for table in schemas.CLINICAL_TABLES}
