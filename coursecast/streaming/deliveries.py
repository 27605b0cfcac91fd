"""Update a live table from named batches (deliveries) instead of a stream."""

from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions.clock import utc_year
from coursecast.operators.logs import build_unified_log
from coursecast.operators.tables import create_local_df
from coursecast.schema import EVENT, SUBMISSION, table_name
from coursecast.sources.batch_tables import AppendTable
from coursecast.sources.folders import Folder
from coursecast.sources.logs import SCHEMAS, read_table
from coursecast.streaming.runner import LiveTable


def apply_delivery(table: LiveTable, name: str, log: DataFrame) -> bool:
    """Apply a delivery idempotently by name. Return False if it was already applied.

    The commit marker is written last. If the job fails before then, the next delivery reuses the
    batch number and supersedes any partial output, so the failed delivery can safely be retried.
    """
    commit_log = Folder(log.sparkSession, f"{table.folder}/_receipts")
    marker = f"delivery-{quote(name, safe='')}"
    existing_markers = commit_log.names()
    if marker in existing_markers:
        return False
    table.apply(log, len(existing_markers))
    commit_log.touch(marker)
    return True


def iter_yearly_deliveries(log: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield backfill deliveries by UTC year, oldest first, for events and then submissions."""
    year_ranges = log.groupBy("source", utc_year()).agg(
        F.min("timestamp"), F.max("timestamp")
    )
    for source, year, min_ts, max_ts in sorted(year_ranges.collect()):
        in_year = (F.col("source") == source) & F.col("timestamp").between(
            min_ts, max_ts
        )
        yield f"{source}s-{year}", log.where(in_year)


def ingest_new_files(
    spark: SparkSession, table: LiveTable, data_dir: str, split: str
) -> None:
    """Ingest a split's unprocessed files into the table, with one delivery per source and year.

    New files are recorded in a manifest under one `intake_no` before processing. An interrupted
    run therefore resumes with the same deliveries, even if more files have arrived. Files are
    tracked by name and must be immutable.
    """
    manifest = AppendTable(
        spark, f"{table.folder}/_intakes", "intake_no int, file string"
    )
    completed_runs = Folder(spark, f"{table.folder}/_finished_intakes")
    log_names = [table_name(split, source) for source in (EVENT, SUBMISSION)]
    input_files = {
        path[path.rindex(f"/{log_name}.parquet") + 1 :]: unquote(path)
        for log_name in log_names
        for path in read_table(spark, data_dir, log_name).inputFiles()
    }
    run_by_file = {row.file: row.intake_no for row in manifest.read().collect()}
    num_runs = max(run_by_file.values(), default=-1) + 1
    if new_files := sorted(input_files.keys() - run_by_file.keys()):
        new_files_df = create_local_df(spark, zip(new_files), "file string")
        manifest.write(num_runs, new_files_df.withColumn("intake_no", F.lit(num_runs)))
        run_by_file |= dict.fromkeys(new_files, num_runs)
        num_runs += 1

    for run_no in range(len(completed_runs.names()), num_runs):
        paths = {
            file: input_files[file]
            for file, run in run_by_file.items()
            if run == run_no
        }
        for name, delivery_df in iter_yearly_deliveries(
            _read_files(spark, log_names, paths)
        ):
            apply_delivery(table, f"intake-{run_no}-{name}", delivery_df)
        completed_runs.touch(str(run_no))


def _read_files(
    spark: SparkSession, log_names: Sequence[str], paths: Mapping[str, str]
) -> DataFrame:
    def read_log_files(log_name: str) -> DataFrame:
        if log_paths := [
            path for file, path in paths.items() if file.startswith(log_name)
        ]:
            return spark.read.schema(SCHEMAS[log_name]).parquet(*log_paths)
        return create_local_df(spark, [], SCHEMAS[log_name])

    return build_unified_log(*map(read_log_files, log_names))
