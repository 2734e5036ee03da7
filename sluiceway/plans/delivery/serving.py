"""Process routed requests with one distributed write per catalog step, covering all tenants."""

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, field
from functools import cache, partial, reduce
from itertools import groupby
from operator import attrgetter

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from sluiceway.operators.joins import join_lookup
from sluiceway.plans.delivery import outcomes
from sluiceway.plans.exports.registry import EXPORTS, ExportTargets, Export, find_export
from sluiceway.sinks.archive import encode_rows, try_publish_records
from sluiceway.sinks.staging import format_error
from sluiceway.sources.origins import TableSource
from sluiceway.workspace import materialize_to_parquet

logger = logging.getLogger(__name__)

_MAX_CONCURRENT_KEYS = 8
# Maximum number of tenant IDs in a filter. Above this, a full table scan is no more expensive.
_TENANTS_PER_FILTER = 1_000

_STEP_CONFIG_COLUMNS = ("export_name", "query_name", "vendor", "env", "region")
_FILE_KEY = ("export_key", "step", "target")
_WRITE_RESULT_TYPES = {
    "target": "string",
    "row_count": "bigint",
    "error": "string",
    "is_unreadable": "boolean",
    "available_at": "timestamp_ntz",
}


@dataclass(frozen=True)
class Exporter:
    """Writes requested files to ``<archive>/<bucket>/<path>``.

    A step's ``query_name`` is a key of ``exports`` or a ``.sql`` file in the ``statements`` folder.
    """

    origin: TableSource
    archive: str
    exports: Mapping[str, Export] = field(default_factory=lambda: EXPORTS)
    statements: str | None = None

    def serve(self, routed_steps: DataFrame, as_of_request: bool = False) -> DataFrame:
        """Write the files, and return one outcome per request and step.

        A file targeted by multiple requests is written once, using their latest ``run_at``. With
        ``as_of_request``, rows loaded after the request was received are excluded.

        A request stops at its first failed or empty step: earlier files are kept and later steps
        are ``skipped``. Failures are reported, not raised. A failure in one tenant's database or
        file does not affect other tenants. Export keys are processed concurrently.
        """
        target = F.concat("bucket", F.lit("/"), "path")
        routed_steps = materialize_to_parquet(
            routed_steps.withColumn("target", target), "routed"
        )
        valid_requests = routed_steps.filter(F.col("status") == outcomes.ROUTED)
        with ThreadPoolExecutor(_MAX_CONCURRENT_KEYS) as pool:
            futures = []
            for _, steps in groupby(
                _collect_steps(valid_requests), attrgetter("export_key")
            ):
                serve_key = inheritable_thread_target(routed_steps.sparkSession)(
                    self._serve_key
                )
                task = partial(serve_key, valid_requests, list(steps), as_of_request)
                futures.append(pool.submit(copy_context().run, task))
        write_results = [
            step_result for future in futures for step_result in future.result()
        ]
        empty_results = _to_write_results(routed_steps.select(*_FILE_KEY).limit(0))
        return _build_outcomes(
            routed_steps, reduce(DataFrame.union, write_results, empty_results)
        )

    def _serve_key(
        self, requests: DataFrame, steps: Sequence[Row], as_of_request: bool
    ) -> list[DataFrame]:
        write_results, previous_step_requests = [], None
        for step in steps:
            step_columns = {
                "export_key": F.lit(step.export_key),
                "step": F.lit(step.step),
            }
            step_requests = requests.filter(
                (requests.export_key == step.export_key) & (requests.step == step.step)
            )
            if previous_step_requests is not None:
                succeeded = _assign_step_status(
                    previous_step_requests, write_results[-1]
                ).filter(F.col("status") == outcomes.SUCCESS)
                step_requests = step_requests.join(
                    succeeded.select("request_id"), "request_id", "left_semi"
                )
                step_requests = materialize_to_parquet(step_requests, "routed")
                if step_requests.isEmpty():
                    break
            publish_results = self._publish(
                step.query_name,
                _build_export_targets(step_requests, step, as_of_request),
            )
            write_results.append(
                _to_write_results(publish_results.withColumns(step_columns))
            )
            previous_step_requests = step_requests
        return write_results

    def _publish(self, query_name: str, targets: ExportTargets) -> DataFrame:
        """Run an export and return the write result for each non-empty or failed file."""
        unreadable_tenants: set[int] = set()

        @cache
        def read_source(table: str) -> DataFrame:
            df, failed_tenants = self.origin.read(table, targets.files, targets.tenants)
            unreadable_tenants.update(failed_tenants)
            return df

        try:
            export = find_export(query_name, self.exports, self.statements)
            records = encode_rows(export.rows(read_source, targets))
            failed_paths = targets.files.filter(
                F.col("fi_id").isin(*unreadable_tenants)
            ).select("path")
            if unreadable_tenants:
                records = join_lookup(records, failed_paths, ["path"], "left_anti")
            write_results = try_publish_records(records, self.archive)
        except Exception as error:
            logger.exception("Export %s failed", query_name)
            return targets.files.withColumn("error", F.lit(format_error(error)))
        if (
            targets.as_of_run
            and (availability_times := export.available_at(read_source, targets))
            is not None
        ):
            write_results = materialize_to_parquet(
                write_results.join(availability_times, "path", "left"), "written"
            )
        failed_paths = failed_paths.withColumn("is_unreadable", F.lit(True))
        return write_results.unionByName(failed_paths, allowMissingColumns=True)


def _collect_steps(requests: DataFrame) -> list[Row]:
    """Collect the requested steps. The row count is bounded by catalog size, not request volume."""
    run_date = F.col("run_at").cast("date")
    steps = requests.groupBy("export_key", "step", *_STEP_CONFIG_COLUMNS).agg(
        F.min(run_date).alias("first_day"),
        F.max(run_date).alias("last_day"),
        F.slice(F.collect_set("fi_id"), 1, _TENANTS_PER_FILTER + 1).alias("tenants"),
    )
    return sorted(steps.collect())


def _build_export_targets(
    step_requests: DataFrame, step: Row, as_of_run: bool
) -> ExportTargets:
    file_columns = (
        F.col("target").alias("path"),
        "fi_id",
        "source_cluster",
        "source_database",
    )
    return ExportTargets(
        files=step_requests.groupBy(*file_columns).agg(F.max("run_at").alias("run_at")),
        days=(step.first_day, step.last_day),
        per_tenant=bool(step.tenants),
        tenants=step.tenants if 0 < len(step.tenants) <= _TENANTS_PER_FILTER else None,
        settings={
            "export_file_key": step.export_key,
            **{name: step[name] for name in _STEP_CONFIG_COLUMNS},
        },
        as_of_run=as_of_run,
    )


def _to_write_results(files: DataFrame) -> DataFrame:
    files = files.withColumnRenamed("path", "target")
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _WRITE_RESULT_TYPES.items()
        if name not in files.columns
    }
    return files.withColumns(missing_columns).select(
        "export_key", "step", *_WRITE_RESULT_TYPES
    )


def _assign_step_status(routed_steps: DataFrame, write_results: DataFrame) -> DataFrame:
    """Set each step's status from its file's write result, independently of earlier steps."""
    step_status = (
        F.when(F.col("is_unreadable"), outcomes.missing_tenant())
        .when(F.col("received_at") < F.col("available_at"), outcomes.empty())
        .when(F.col("error").isNotNull(), outcomes.failure(F.col("error")))
        .when(F.col("row_count").isNull(), outcomes.empty())
        .otherwise(outcomes.success())
    )
    joined = join_lookup(routed_steps, write_results, _FILE_KEY, "left")
    return _with_status(joined, F.col("status") == outcomes.ROUTED, step_status)


def _build_outcomes(routed_steps: DataFrame, write_results: DataFrame) -> DataFrame:
    request_window = Window.partitionBy("request_id").orderBy("step")
    is_success = F.col("status") == outcomes.SUCCESS
    has_prior_failure = ~F.every(is_success).over(
        request_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    step_outcomes = _assign_step_status(routed_steps, write_results).withColumn(
        "stopped", has_prior_failure
    )
    return (
        _with_status(step_outcomes, F.col("stopped"), outcomes.skipped())
        .withColumn("row_count", F.when(is_success, F.col("row_count")))
        .select(*outcomes.OUTCOME_SCHEMA.names, "reason")
    )


def _with_status(steps: DataFrame, condition: Column, new_status: Column) -> DataFrame:
    return steps.withColumns(
        {
            name: F.when(condition, new_status[name]).otherwise(F.col(name))
            for name in outcomes.STATUS_COLUMNS
        }
    )
