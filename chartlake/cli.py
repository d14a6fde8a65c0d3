"""Command line: `python -m chartlake <command>`, or the same through `spark-submit`."""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from chartlake import schemas
from chartlake.operators import runs
from chartlake.operators.record_sets import table_counts
from chartlake.plans import ingest, ledger, load, maintenance, reports
from chartlake.queries.catalog import QUERIES
from chartlake.session import build_session
from chartlake.sources.dataset import ensure_parallelism
from chartlake.sources.json_lines import stage_json_lines
from chartlake.sources.warehouse import Warehouse
from chartlake.streaming.catalog import STREAM_JOBS, build_job

Options = argparse.Namespace


def _ingest(spark: SparkSession, options: Options) -> None:
    """Ingest the bundle files below a folder as one tracked run."""
    warehouse = Warehouse(spark, options.destination)
    if options.resume:
        done = ingest.recover_interrupted_runs(warehouse, options.source)
        if not done.filter(col("source_prefix") == options.prefix).isEmpty():
            print(f"Nothing to do: '{options.prefix}' has a successful run.")
            return
    manifest = spark.read.parquet(options.manifest) if options.manifest else None
    outcome = ingest.ingest_folder(
        warehouse, options.source, options.prefix, options.max_files, manifest
    )
    print(json.dumps(outcome.asDict()))


def _ingest_packed(spark: SparkSession, options: Options) -> None:
    """Ingest a Parquet table of bundle files, as one tracked run per delivery."""
    files = spark.read.schema(schemas.BUNDLE_FILES).parquet(options.source)
    files = ensure_parallelism(
        files.filter(col("source_prefix").startswith(options.prefix))
    )
    job = ingest.resume_deliveries if options.resume else ingest.ingest_deliveries
    outcomes = job(
        Warehouse(spark, options.destination), files, options.source, options.max_files
    )
    _output_outcomes(outcomes, options)


def _read_staged_records(spark: SparkSession, options: Options) -> DataFrame:
    if options.lines:
        return stage_json_lines(spark, options.staged)
    return ensure_parallelism(
        spark.read.schema(schemas.STAGED_RECORDS).parquet(options.staged)
    )


def _load(spark: SparkSession, options: Options) -> None:
    """Load staged records, from Parquet or JSON-lines files, as one tracked run per batch."""
    warehouse = Warehouse(spark, options.destination)
    outcomes = load.load_batches(
        warehouse, _read_staged_records(spark, options), options.staged, options.mode
    )
    _output_outcomes(outcomes, options)


def _merge(spark: SparkSession, options: Options) -> None:
    """Update and insert staged records by id, as one tracked run per batch."""
    warehouse = Warehouse(spark, options.destination)
    _output_outcomes(
        load.merge_batches(
            warehouse, _read_staged_records(spark, options), options.staged
        ),
        options,
    )


def _rollback(spark: SparkSession, options: Options) -> DataFrame:
    """Delete the rows of some runs from the clinical tables."""
    return maintenance.roll_back(Warehouse(spark, options.destination), options.run_ids)


def _compact(spark: SparkSession, options: Options) -> DataFrame:
    """Keep only the last load of every record."""
    report = maintenance.compact(Warehouse(spark, options.destination))
    return report.groupBy("table_name").agg(
        count("*").alias("rows_kept"), F.sum("rows_dropped").alias("rows_dropped")
    )


def _unused(spark: SparkSession, options: Options) -> None:
    """List the data folders that no table uses any more."""
    for folder in Warehouse(spark, options.destination).unused_folders():
        print(folder)


def _export(spark: SparkSession, options: Options) -> None:
    """Write the clinical tables as JSON lines, and check that they read back."""
    tables = Warehouse(spark, options.destination).clinical()
    print("Exported", ", ".join(load.export_tables(tables, options.folder)))


def _extract(spark: SparkSession, options: Options) -> None:
    """Store a pseudonymized copy of the clinical tables. The secret comes from standard input."""
    tables = Warehouse(spark, options.destination).clinical()
    reports.publish_extract(
        tables, Warehouse(spark, options.folder), sys.stdin.readline().strip()
    )


def _history(spark: SparkSession, options: Options) -> DataFrame:
    """Show the latest runs."""
    return runs.run_history(
        Warehouse(spark, options.destination).ledger(), options.limit
    )


def _counts(spark: SparkSession, options: Options) -> DataFrame:
    """Count the rows of the clinical tables."""
    return table_counts(Warehouse(spark, options.destination).clinical())


def _report(spark: SparkSession, options: Options) -> DataFrame:
    """Compute one of the five standard reports."""
    tables = Warehouse(spark, options.destination).clinical()
    return reports.REPORTS[options.name](tables, options.as_of)


def _publish(spark: SparkSession, options: Options) -> None:
    """Compute the five standard reports and store them in the warehouse."""
    published = reports.publish_reports(
        Warehouse(spark, options.destination), options.as_of
    )
    print("Published", ", ".join(published))


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run a Spark SQL query over the tables of the warehouse."""
    Warehouse(spark, options.destination).register_views()
    return spark.sql(options.statement or sys.stdin.read())


def _stream(spark: SparkSession, options: Options) -> DataFrame:
    """Run a streaming job over the Parquet files that arrive in <inbox>/<table>/."""
    warehouse = Warehouse(spark, options.destination)
    job = build_job(options.name, warehouse, options.inbox, options.as_of)
    if options.every:
        job.follow(options.every)
    else:
        job.catch_up()
    return job.result()


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a ready-made query over a warehouse or a snapshot folder."""
    query = QUERIES[options.name]
    timed = "as_of" in inspect.signature(query).parameters
    return query(spark, options.data, **({"as_of": options.as_of} if timed else {}))


def _output_result(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _output_outcomes(outcomes: DataFrame, options: Options) -> None:
    _output_result(outcomes, options)
    ingest.raise_on_failure(outcomes)


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.replace(tzinfo=moment.tzinfo or timezone.utc).astimezone(timezone.utc)


def _add_env_option(
    parser: argparse.ArgumentParser, name: str, text: str, **details
) -> None:
    """An option that falls back to a variable such as CHARTLAKE_MAX_FILES, then to its default."""
    variable = f"CHARTLAKE_{name.upper().replace('-', '_')}"
    if value := os.environ.get(variable):
        details["default"] = value
    required = "default" not in details
    parser.add_argument(
        f"--{name}", required=required, help=f"{text} [${variable}]", **details
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chartlake", description="Clinical data jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    stored, shown, dated, delivered = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    _add_env_option(stored, "destination", "root folder of the warehouse")
    shown.add_argument("--output", help="write the result to this new Parquet folder")
    shown.add_argument("--rows", type=int, default=100, help="rows to print otherwise")
    dated.add_argument(
        "--as-of", type=_moment, default=ledger.utc_now(), help="ISO time; default now"
    )
    _add_env_option(delivered, "source", "where the bundle files are")
    _add_env_option(
        delivered, "prefix", "take only paths that start with this", default=""
    )
    _add_env_option(
        delivered,
        "max-files",
        "take only the first files; 0 is all",
        type=int,
        default=None,
    )
    delivered.add_argument(
        "--resume",
        action="store_true",
        help="clean up stopped runs and skip what is loaded",
    )

    def command(
        handler: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        text = handler.__doc__
        added = commands.add_parser(name, parents=shared, help=text, description=text)
        added.set_defaults(handler=handler)
        return added

    command(_ingest, delivered, stored).add_argument(
        "--manifest",
        help="a Parquet table of object_name and size_bytes, instead of listing",
    )
    command(_ingest_packed, delivered, stored, shown)

    loading = command(_load, stored, shown)
    merging = command(_merge, stored, shown)
    loading.add_argument(
        "--mode", choices=[m.value for m in load.WriteMode], default="append"
    )
    for staging in (loading, merging):
        staging.add_argument("staged")
        staging.add_argument(
            "--lines", action="store_true", help="read <staged>/<table>/ as text"
        )

    command(_rollback, stored, shown).add_argument(
        "run_ids", nargs="+", metavar="run_id"
    )
    command(_compact, stored, shown)
    command(_unused, stored)
    command(_export, stored).add_argument("folder")
    command(_extract, stored).add_argument("folder")
    command(_history, stored, shown).add_argument("--limit", type=int, default=10)
    command(_counts, stored, shown)
    command(_report, stored, dated, shown).add_argument("name", choices=reports.REPORTS)
    command(_publish, stored, dated)
    command(_sql, stored, shown).add_argument(
        "statement", nargs="?", help="default: stdin"
    )

    streaming = command(_stream, stored, dated, shown)
    streaming.add_argument("name", choices=STREAM_JOBS)
    streaming.add_argument("inbox")
    streaming.add_argument(
        "--every", help="keep running at this interval, e.g. '1 minute'"
    )

    querying = command(_query, dated, shown)
    querying.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    querying.add_argument("data")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a run failed or a load was refused."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chartlake").setLevel(logging.INFO)
    try:
        result = options.handler(build_session(), options)
    except (ingest.RunFailedError, load.TableNotEmptyError) as error:
        print(error, file=sys.stderr)
        return 1
    if result is not None:
        _output_result(result, options)
    return 0
