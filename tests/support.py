"""Helpers for building small test tables and comparing results."""

import math
import zlib
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from functools import cached_property
from itertools import count

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chartlake import schemas
from chartlake.operators.joins import BROADCAST_LIMIT_SETTING
from chartlake.operators.running import HOT_GROUP_SETTING
from chartlake.queries import catalog

LARGE_SCALE_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    HOT_GROUP_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}

_id_counter = count()


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def is_test_patient(patient_id):
    return zlib.crc32(patient_id.encode()) % 5 == 0


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(table, rows):
    """Build an Arrow table from row dicts.

    Missing columns are null, except required clinical table columns, which get defaults.
    """
    if table in schemas.CLINICAL_TABLES:
        defaults = {"patient_id": "p", "run_id": "run", "loaded_at": utc(2025, 1, 1)}
        rows = [
            defaults | {schemas.id_column(table): f"id{next(_id_counter):06d}"} | row
            for row in rows
        ]
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.INPUT_TABLES[table])
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(
        make_arrow_table(table, rows), schemas.INPUT_TABLES[table]
    )


def make_conditions_df(spark, code_sets):
    """Build a conditions DataFrame with one active condition per patient and code."""
    rows = (
        {"patient_id": patient, "code": str(code), "clinical_status": "active"}
        for patient, codes in code_sets.items()
        for code in codes
    )
    return make_df(spark, "conditions", rows)


def collect_code_sets(snapshot, view="held_codes"):
    rows = snapshot.sql(
        f"SELECT patient_id, list(code) AS codes FROM {view} GROUP BY ALL"
    )
    return {row["patient_id"]: frozenset(row["codes"]) for row in rows}


def collect_rows(df):
    return df.toArrow().to_pylist()


def column(df, name):
    return [row[name] for row in collect_rows(df)]


class Snapshot:
    """A directory of Parquet input tables, accessible from Spark, DuckDB and plain Python."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    @classmethod
    def of(cls, spark, folder, **tables):
        for table in schemas.INPUT_TABLES:
            pq.write_table(
                make_arrow_table(table, tables.get(table, [])),
                folder / f"{table}.parquet",
            )
        return cls(spark, folder)

    def __getitem__(self, table):
        return pq.read_table(self.folder / f"{table}.parquet").to_pylist()

    def query(self, name, **options):
        return collect_rows(
            catalog.QUERIES[name](self.spark, str(self.folder), **options)
        )

    @cached_property
    def _database(self):
        connection = duckdb.connect()
        connection.execute("SET TimeZone = 'UTC'")
        for table in schemas.INPUT_TABLES:
            connection.execute(
                f"CREATE TABLE {table} AS FROM '{self.folder / table}.parquet'"
            )
        return connection

    def sql(self, query):
        return (
            self._database.sql(catalog.with_shared_views(query))
            .to_arrow_table()
            .to_pylist()
        )

    def expected(self, name):
        return (
            self._database.sql(catalog.equivalent_sql(name))
            .to_arrow_table()
            .to_pylist()
        )


def _is_close(left, right, tolerance):
    if not isinstance(left, float) or not isinstance(right, (float, int, Decimal)):
        return left == right
    both_nan = math.isnan(left) and math.isnan(right)
    return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert that both results have the same column order and rows, ignoring row order."""
    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    float_columns = [
        name
        for name in actual[0]
        if any(isinstance(row[name], float) for row in actual)
    ]

    def sort_key(row):
        exact_values = [
            str(value) for name, value in row.items() if name not in float_columns
        ]
        float_values = [row[name] for name in float_columns]
        return exact_values + [
            "" if n is None else f"{round(float(n) + 1e-7, 4) + 0}"
            for n in float_values
        ]

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(_is_close(left[name], right[name], tolerance) for name in left), (
            left,
            right,
        )
