"""Feed load jobs: extract, land, verify, stage, reconcile, publish, and record the batch status."""

import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from karvan.errors import (
    BatchRefused,
    ConfigurationError,
    ReconciliationError,
    DamagedSource,
    EmptyBatch,
    LandingError,
    LedgerError,
    format_error,
)
from karvan.jobs.feeds import DELIVERIES, EXTRACT, FEEDS, STAGE, Feed
from karvan.jobs.publishing import (
    ChangeCounts,
    last_batch_id,
    latest_dates,
    publish_snapshot,
    purge_batch,
    purge_batches,
    stage_batch,
    read_staged_batch,
)
from karvan.jobs.verification import ATTEMPT_COLUMNS, CopyVerifier
from karvan.operators.changes import (
    compare_slices,
    get_current_rows,
    filter_to_slices,
    get_stale_slices,
    superseded_rows,
)
from karvan.operators.extracts import LoadMode, LoadWindow
from karvan.operators.fingerprints import CONTENT_MISMATCH, OK, CopyCheck, fingerprint
from karvan.operators.ledger import FAILED, SUCCESS
from karvan.operators.manifests import parse_manifests
from karvan.operators.reconcile import check_landings, reconcile_batches
from karvan.runtime import run_concurrently, materialize, create_report_df
from karvan.sources.inputs import Inputs, Source, open_inputs
from karvan.sources.landing import RETIRED, ExtractRequest
from karvan.sources.tables import Audit, Table
from karvan.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """The final status, row counts and error of a batch."""

    batch_type: str
    batch_id: int | None
    status: str
    staged_rows: int = 0
    changes: ChangeCounts = ChangeCounts()
    error: Exception | None = None


class Load:
    """Loads a single batch of a feed.

    Without ``batch_id`` this starts a new batch in the ledger; with one it resumes that batch. ``run`` executes
    all steps, or they can be called individually, including from separate processes. A failed step marks the
    batch FAILED and can be retried. Steps are idempotent: rerunning a completed step is a no-op, even if later
    batches have superseded this one.

    Landed data is verified against a second read of the source, and staged data against the landed data, by row
    count and content. A step is retried on a mismatch, and ``verifier`` records the result of each check. If the
    last attempt also fails, the mismatched rows are saved, and the batch is purged and marked as failed.

    A resumed batch keeps its original date range. The constructor rejects an id that is unknown or belongs to
    another feed, or a snapshot date outside the batch's range, before anything is written or recorded.
    """

    def __init__(
        self,
        feed: Feed,
        inputs: Inputs,
        warehouse: Warehouse,
        snapshot_date: date,
        mode: LoadMode | None = None,
        batch_id: int | None = None,
        triggered_by: str = "karvan",
    ):
        self.feed = feed
        self.snapshot_date = snapshot_date
        self._inputs, self._warehouse = inputs, warehouse
        self.staging = warehouse.table(feed.staging_table)
        self.snapshot = warehouse.table(feed.snapshot_table)
        self._is_new = batch_id is None
        self._staged_rows = 0
        self.request = (
            self._new_request(mode)
            if self._is_new
            else self._earlier_request(mode, batch_id)
        )
        self.window = _get_load_window(self.request)
        if self._is_new:
            query_hash = self.request.fingerprint
            request_json = self.request.to_json()
            batch_id = warehouse.ledger.start(
                feed.batch_type, triggered_by, query_hash, request=request_json
            )
        self.batch_id = batch_id
        self.verifier = CopyVerifier(feed.quantity, warehouse.mismatches(batch_id))

    def run(self) -> Outcome:
        """Extract, stage and publish the batch."""
        return Outcome(
            self.feed.batch_type, self.batch_id, SUCCESS, self.stage(), self.publish()
        )

    def stage(self) -> int:
        """Load the source into staging, via the landing zone if the feed uses one. Returns the staged row count."""
        with self._recording_failure():
            if (
                self.request.changes_only
                and not self._success()
                and self._stale_slices().isEmpty()
            ):
                purge_batch(self.staging, self.batch_id)
                return 0
        if not self.feed.lands:
            return self.stage_from_source()
        # A new batch that was just landed has no state from earlier runs, so it needs no reconciliation.
        return (
            self._stage_landing()
            if not self.land() and self._is_new
            else self.stage_from_landing()
        )

    def land(self, force: bool = False) -> bool:
        """Extract to the landing zone. Returns True if skipped because the same extract is already landed or staged."""
        landing = self._warehouse.landing
        request = self.request
        batch_id = self.batch_id

        def extract_and_land() -> bool:
            extract_df = self.feed.layout(EXTRACT, self._extract())
            return landing.land(
                extract_df,
                request,
                batch_id,
                True,
                partial(self.verifier.check, EXTRACT, self._extract),
            )

        with self._recording_failure():
            if force and self._success():
                raise BatchRefused(
                    f"Batch {batch_id} is finished; open a new one to read the source again"
                )
            if not force and (
                self._finished_staging() is not None
                or landing.is_intact(request, batch_id)
            ):
                return True
            return self._until_verified(extract_and_land)

    def stage_from_landing(self) -> int:
        """Stage the landed extract without reading the source, then mark the landing as retired.

        The batch is reconciled first, and its existing rows are purged if it is inconsistent. A landing that is
        unverified, or whose extract parameters differ from those in the ledger, must be re-extracted.
        """
        with self._recording_failure():
            if (row_count := self._finished_staging()) is not None:
                return row_count
            if reasons := self.inconsistencies(for_publish=False):
                log.warning(
                    "Clearing batch %d before it is staged: %s",
                    self.batch_id,
                    ", ".join(reasons),
                )
                self._purge()
            if "query_hash" in reasons:
                raise LandingError(
                    f"Batch {self.batch_id} was landed with other parameters; extract it again"
                )
        return self._stage_landing()

    def stage_from_source(self) -> int:
        """Extract directly into staging, bypassing the landing zone. Returns the staged row count."""
        with self._recording_failure():
            row_count = self._finished_staging()
            return self._stage(self._extract()) if row_count is None else row_count

    def close(self, **metrics) -> None:
        """Mark the batch as successful. ``publish`` calls this itself; call it directly for staging-only batches."""
        staged_rows = self._staged_rows or self.count_staged()
        self._warehouse.ledger.finish(
            self.batch_id, SUCCESS, "OK", staged_rows=staged_rows, **metrics
        )

    @cached_property
    def slices(self) -> DataFrame:
        """The ``compare_slices`` diff between the source and the rows staged by other batches."""
        source_df = self.feed.extract(
            self._inputs, self.window, self.request.snapshot_date
        )
        staged_df = (
            self.staging.read()
            if self.staging.exists()
            else source_df.limit(0).selectExpr("*", "0L as batch_id")
        )
        other_batches_df = staged_df.filter(F.col("batch_id") != self.batch_id)
        return materialize(
            compare_slices(
                source_df, other_batches_df, self.feed.slice_keys, self.feed.quantity
            )
        )

    def staged(self) -> DataFrame:
        """Return the batch's rows in the staging table."""
        return read_staged_batch(self.staging, self.batch_id)

    def count_staged(self) -> int:
        return self.staged().count() if self.staging.exists() else 0

    def published(self) -> DataFrame:
        """Return the batch's rows in the snapshot; empty unless it is the most recently published batch."""
        if not self.snapshot.exists():
            return create_report_df(
                self.snapshot.spark, [], f"{self.feed.snapshot_schema}, batch_id bigint"
            )
        batch_df = self.snapshot.read().filter(F.col("batch_id") == self.batch_id)
        return batch_df.select(
            *StructType.fromDDL(self.feed.snapshot_schema).names, "batch_id"
        )

    def publish(self) -> ChangeCounts:
        """Overwrite the snapshot with this batch's data. An empty or inconsistent batch is purged and rejected.

        A changes-only batch has a subset of the slices, possibly none. It publishes the day's current rows across batches.
        """
        with self._recording_failure():
            if (success_record := self._success() or {}).get("snapshot_date") == str(
                self.snapshot_date
            ):
                return ChangeCounts(success_record["published_rows"])
            reasons = self.inconsistencies()
            is_empty = reasons == ["nothing_staged"]
            if reasons and not (
                is_empty and self.request.changes_only and self.staging.exists()
            ):
                self._purge()
                error_class = EmptyBatch if is_empty else BatchRefused
                raise error_class(
                    f"Batch {self.batch_id} is unfit to publish: {', '.join(reasons)}"
                )
            if (
                staged_df := (
                    self._unpublished_day()
                    if self.request.changes_only
                    else self.staged()
                )
            ) is None:
                self.close(snapshot_date=str(self.snapshot_date), published_rows=0)
                return ChangeCounts()
            snapshot_df = self.feed.snapshot(
                staged_df, self._inputs, self.snapshot_date
            )
            # An incremental batch whose window starts after the snapshot date has no stock data for that date.
            published_for = (
                self.snapshot_date
                if (self.window.since or date.min) <= self.snapshot_date
                else None
            )
            changes = publish_snapshot(
                self.snapshot,
                snapshot_df,
                self.feed.snapshot_keys,
                self.batch_id,
                published_for,
            )
            self.close(
                snapshot_date=str(self.snapshot_date),
                published_rows=changes.total_count,
            )
            return changes

    def inconsistencies(self, for_publish: bool = True) -> list[str]:
        """Return the failed checks that block publishing (or staging, if not ``for_publish``); empty if consistent."""
        staged_df = (
            self.staged()
            if self.staging.exists()
            else create_report_df(self.staging.spark, [], "batch_id bigint")
        )
        if for_publish and staged_df.isEmpty():
            return ["nothing_staged"]
        violations_df = reconcile_batches(
            self.feed.batch_type,
            self._warehouse.ledger.states(self.batch_id),
            parse_manifests(
                self._warehouse.landing.manifests((self.feed.batch_type, self.batch_id))
            ),
            staged_df,
            self.published(),
            for_publish,
        )
        reasons = [violation.reason for violation in violations_df.collect()]
        # Skip the content check for rows staged by this run, which were already verified.
        check = (
            self._against_retired_landing()
            if for_publish and not self._staged_rows
            else None
        )
        if check and check.verdict == CONTENT_MISMATCH:
            reasons.append("content")
        return sorted(reasons)

    def _new_request(
        self, mode: LoadMode | None, exclude_batch_id: int | None = None
    ) -> ExtractRequest:
        window = self._choose_window(mode, exclude_batch_id)
        mode_flags = (
            window.mode == LoadMode.SINGLE_DATE,
            window.mode == LoadMode.CHANGES,
        )
        return ExtractRequest(
            self.feed.batch_type,
            self.feed.query,
            window.since,
            self.snapshot_date,
            *mode_flags,
        )

    def _earlier_request(self, mode: LoadMode | None, batch_id: int) -> ExtractRequest:
        start_record = self._warehouse.ledger.opening(batch_id)
        if start_record is None:
            raise LedgerError(f"Batch {batch_id} was never started")
        if start_record["batch_type"] != self.feed.batch_type:
            raise LedgerError(
                f"Batch {batch_id} belongs to {start_record['batch_type']}, not to {self.feed.batch_type}"
            )
        if "request" not in start_record:
            # An adopted (pre-existing) ledger doesn't record the date ranges of its batches.
            return self._new_request(mode or LoadMode.DAILY, batch_id)
        request = ExtractRequest.from_json(start_record["request"])
        start_date = (
            (request.since or date.min)
            if self.feed.keeps_history
            else request.snapshot_date
        )
        if (
            not min(start_date, request.snapshot_date)
            <= self.snapshot_date
            <= request.snapshot_date
        ):
            raise BatchRefused(
                f"Batch {batch_id} was opened for {request.snapshot_date}, not {self.snapshot_date}"
            )
        if (
            mode in (LoadMode.FULL, LoadMode.SINGLE_DATE, LoadMode.CHANGES)
            and mode != _get_load_window(request).mode
        ):
            raise BatchRefused(
                f"Batch {batch_id} was opened in {_get_load_window(request).mode} mode, not in {mode} mode"
            )
        return request

    def _choose_window(
        self, mode: LoadMode | None, exclude_batch_id: int | None
    ) -> LoadWindow:
        default_mode = (
            LoadMode.INCREMENTAL if self.feed.keeps_history else LoadMode.FULL
        )
        mode = LoadMode(mode or default_mode)
        if (
            mode == LoadMode.FULL
            or mode == LoadMode.DAILY
            and not self.feed.keeps_history
        ):
            return LoadWindow()
        if not self.feed.keeps_history:
            raise ConfigurationError(
                f"{self.feed.batch_type} is always loaded in full, not in {mode} mode"
            )
        if mode == LoadMode.SINGLE_DATE:
            return LoadWindow.on(self.snapshot_date)
        if mode == LoadMode.CHANGES:
            return LoadWindow(mode)
        watermark = max(
            (
                day
                for label, day in latest_dates(self.staging).items()
                if label != str(exclude_batch_id)
            ),
            default=None,
        )
        if mode == LoadMode.DAILY and watermark and watermark >= self.snapshot_date:
            return LoadWindow.on(self.snapshot_date)
        return LoadWindow.after(watermark)

    def _extract(self) -> DataFrame:
        source_df = self.feed.extract(
            self._inputs, self.window, self.request.snapshot_date
        )
        return (
            filter_to_slices(source_df, self._stale_slices())
            if self.request.changes_only
            else source_df
        )

    def _stale_slices(self) -> DataFrame:
        return get_stale_slices(self.slices, self.feed.slice_keys)

    def _unpublished_day(self) -> DataFrame | None:
        """Return the snapshot date's current rows across batches, or None if none were staged since it was published."""
        staged_df = self.staging.read().filter(
            F.col(self.feed.slice_keys[0]) == self.snapshot_date
        )
        if _is_published_for(self.snapshot, self.snapshot_date):
            if staged_df.filter(
                F.col("batch_id") > last_batch_id(self.snapshot)
            ).isEmpty():
                return None
        return get_current_rows(staged_df, self.feed.slice_keys)

    def _success(self) -> dict | None:
        return self._warehouse.ledger.success(self.batch_id)

    def _finished_staging(self) -> int | None:
        """Return the staged row count if the batch succeeded or staging matches its retired landing, otherwise None."""
        if success_record := self._success():
            return success_record.get("staged_rows") or self.count_staged()
        check = self._against_retired_landing()
        return check.found.rows if check and check.verdict == OK else None

    def _against_retired_landing(self) -> CopyCheck | None:
        """Compare the batch's staged rows with its manifest. Returns None if it wasn't staged from a landing."""
        landing = self._warehouse.landing
        batch_key = (self.feed.batch_type, self.batch_id)
        if (manifest := landing.manifest(*batch_key)).get("status") != RETIRED:
            return None
        return landing.check(
            *batch_key, fingerprint(self.staged().select(manifest["column_names"]))
        )

    def _purge(self) -> None:
        if (ledger := self._warehouse.ledger).has_succeeded(self.batch_id):
            ledger.finish(
                self.batch_id, FAILED, "Its rows were found unfit, and purged"
            )
        purge_batch(self.staging, self.batch_id)
        purge_batch(self.snapshot, self.batch_id)

    def _until_verified[T](self, copy_fn: Callable[[], T]) -> T:
        try:
            return self.verifier.retry(copy_fn)
        except ReconciliationError:
            self._purge()
            raise

    def _stage_landing(self) -> int:
        landing = self._warehouse.landing
        batch_key = (self.feed.batch_type, self.batch_id)

        def verify(written_df: DataFrame) -> int:
            staged_fingerprint = self.verifier.check(
                STAGE, partial(landing.open, *batch_key), written_df
            )
            if landing.check(*batch_key, staged_fingerprint).verdict != OK:
                raise LandingError(
                    f"The landing of batch {self.batch_id} has changed since; extract it again"
                )
            return staged_fingerprint.rows

        with self._recording_failure():
            row_count = self._until_verified(
                lambda: self._stage(
                    self.feed.layout(STAGE, landing.open(*batch_key)), verify
                )
            )
            landing.retire(*batch_key)
            return row_count

    def _stage(self, df: DataFrame, verify: Audit[int] | None = None) -> int:
        options = {"replace_all": not self.feed.keeps_history, "verify": verify}
        row_count = self._staged_rows = stage_batch(
            self.staging, df, self.batch_id, self.feed.source_table, **options
        )
        window = self.window
        metrics = {
            "rows_inserted": row_count,
            "load_type": window.mode.name,
            "since_date": window.since,
        }
        self.staging.write_report(
            batch_id=self.batch_id, **metrics, checks=self.verifier.attempts
        )
        if self.feed.keeps_history:
            latest_dates(self.staging)
        log.info(
            "%s: staged %d rows (%s load, since %s)",
            self.staging.name,
            row_count,
            window.mode,
            window.since,
        )
        return row_count

    def _recording_failure(self) -> AbstractContextManager[None]:
        return self._warehouse.ledger.recording_failure(self.batch_id)


def _is_published_for(snapshot: Table, day: date) -> bool:
    return snapshot.version().notes.get("published_for") == str(day)


def _get_load_window(request: ExtractRequest) -> LoadWindow:
    if request.changes_only:
        return LoadWindow(LoadMode.CHANGES)
    if request.single_date:
        return LoadWindow.on(request.since)
    return (
        LoadWindow(LoadMode.INCREMENTAL, request.since)
        if request.since
        else LoadWindow()
    )


def refresh_feeds(
    inputs: Inputs,
    warehouse: Warehouse,
    snapshot_date: date,
    feeds: Sequence[Feed] = FEEDS,
    triggered_by: str = "karvan",
    mode: LoadMode | None = None,
) -> list[Outcome]:
    """Load several feeds concurrently, each as its own batch.

    A feed that fails keeps its previous snapshot and doesn't stop the others.
    """

    def handle_failure(feed: Feed, batch_id: int | None, error: Exception) -> Outcome:
        log.error("%s failed: %s", feed.batch_type, format_error(error))
        return Outcome(feed.batch_type, batch_id, FAILED, error=error)

    def run_load(load: Load) -> Outcome:
        try:
            return load.run()
        except Exception as error:
            return handle_failure(load.feed, load.batch_id, error)

    def start_batch(feed: Feed) -> Callable[[], Outcome]:
        try:
            return partial(
                run_load,
                Load(
                    feed,
                    inputs,
                    warehouse,
                    snapshot_date,
                    mode,
                    triggered_by=triggered_by,
                ),
            )
        except Exception as error:
            return partial(handle_failure, feed, None, error)

    # Start the batches sequentially so that their ids follow the order of the feeds.
    return run_concurrently(warehouse.spark, [start_batch(feed) for feed in feeds])


def stage_feeds(
    inputs: Inputs,
    warehouse: Warehouse,
    day: date,
    feeds: Sequence[Feed],
    mode: LoadMode = LoadMode.FULL,
) -> DataFrame:
    """Land and stage several feeds concurrently, each as its own batch, without publishing them.

    Returns one row per verification attempt, with the batch's final staged row count. A feed that fails
    verification on every attempt is marked as failed and doesn't stop the others.
    """

    def stage_feed(load: Load) -> list[dict]:
        try:
            load.stage()
            load.close()
        except ReconciliationError as error:
            log.error("%s failed: %s", load.feed.batch_type, format_error(error))
        batch_summary = {
            "batch_type": load.feed.batch_type,
            "staged_rows": load.count_staged(),
        }
        return [attempt | batch_summary for attempt in load.verifier.attempts]

    loads = [Load(feed, inputs, warehouse, day, mode) for feed in feeds]
    checks = [
        row
        for rows in run_concurrently(
            warehouse.spark, [partial(stage_feed, load) for load in loads]
        )
        for row in rows
    ]
    return create_report_df(
        warehouse.spark,
        checks,
        f"batch_type string, {ATTEMPT_COLUMNS}, staged_rows bigint",
    )


def refresh_day(inputs: Inputs, warehouse: Warehouse, day: date) -> list[Outcome]:
    """Refresh all five snapshots for the given day, regardless of what earlier runs left in staging.

    Once all feeds have finished, raises the first error that ``handle_missing_feeds`` doesn't handle.
    """
    results = refresh_feeds(inputs, warehouse, day, mode=LoadMode.DAILY)
    if errors := handle_missing_feeds(warehouse, day, results):
        raise errors[0]
    return results


def handle_missing_feeds(
    warehouse: Warehouse, day: date, results: Sequence[Outcome]
) -> list[Exception]:
    """Let planning proceed without empty or corrupt feeds where that is safe. Returns the unhandled errors.

    A snapshot already published for the day is kept. Otherwise, a feed with no data for the day gets an empty
    snapshot. So does a feed whose files are all corrupt, but only if no existing rows would be overwritten.
    """
    feeds_by_type = {feed.batch_type: feed for feed in FEEDS}
    errors = []
    for result in (result for result in results if result.error):
        feed = feeds_by_type[result.batch_type]
        snapshot = warehouse.table(feed.snapshot_table)
        if not isinstance(result.error, EmptyBatch | DamagedSource):
            errors.append(result.error)
        elif _is_published_for(snapshot, day):
            log.warning(
                "%s keeps the snapshot that it published for %s earlier",
                feed.batch_type,
                day,
            )
        elif (
            isinstance(result.error, DamagedSource)
            and snapshot.exists()
            and not snapshot.read().isEmpty()
        ):
            errors.append(result.error)
        else:
            empty_df = create_report_df(warehouse.spark, [], feed.snapshot_schema)
            publish_snapshot(
                snapshot, empty_df, feed.snapshot_keys, result.batch_id, day
            )
    return errors


def refresh_from_sources(
    warehouse: Warehouse,
    day: date,
    tables: Source,
    deliveries: Source | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Load feeds from the ``tables`` source and, optionally, a separate ``deliveries`` source.

    Returns each feed's source kind, status, staged and published row counts, and published quantity.
    """
    inputs = open_inputs(warehouse.spark, tables, deliveries)
    results = refresh_feeds(inputs, warehouse, day, feeds, mode=LoadMode.DAILY)

    def summarize_feed(feed: Feed, result: Outcome) -> dict:
        quantity = 0
        if result.status == SUCCESS:
            quantity = (
                warehouse.table(feed.snapshot_table)
                .read()
                .agg(F.sum(feed.measure))
                .first()[0]
            )
        metrics = {
            "published_rows": result.changes.total_count,
            "published_quantity": Decimal(quantity or 0),
        }
        source = deliveries if deliveries and feed is DELIVERIES else tables
        return vars(result) | metrics | {"source_kind": source.kind}

    schema = """batch_type string, source_kind string, status string, staged_rows bigint, published_rows bigint,
        published_quantity decimal(28,4)"""
    rows = run_concurrently(
        warehouse.spark,
        [partial(summarize_feed, *pair) for pair in zip(feeds, results)],
    )
    return create_report_df(warehouse.spark, rows, schema)


def purge_inconsistent_batches(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Run the ``Load.stage_from_landing`` checks on all of a feed's landed batches and purge those that fail.

    Returns each batch's failure reasons, whether it was purged and must be re-extracted, and its staging and
    snapshot row counts before and after. The ledger and the manifests are not modified.
    """
    tables = {
        "staged": warehouse.table(feed.staging_table),
        "snapshot": warehouse.table(feed.snapshot_table),
    }
    empty_df = create_report_df(warehouse.spark, [], "batch_id bigint")
    table_dfs = [
        table.read() if table.exists() else empty_df for table in tables.values()
    ]
    manifests_df = parse_manifests(warehouse.landing.manifests())
    checks_df = materialize(
        check_landings(
            feed.batch_type, warehouse.ledger.states(), manifests_df, *table_dfs
        )
    )

    purge_report_df = purge_batches(
        [table for table in tables.values() if table.exists()],
        checks_df.filter("reasons != ''"),
    )
    count_exprs = [
        F.sum(
            F.when(F.col("table_name") == table.name, F.col(f"rows_{phase}")).otherwise(
                0
            )
        ).alias(f"{layer}_{phase}")
        for phase in ("before", "after")
        for layer, table in tables.items()
    ]
    batches_df = checks_df.selectExpr(
        "batch_id", "reasons", "reasons != '' as purged", "extract_again"
    )
    return (
        batches_df.join(purge_report_df.drop("purged"), "batch_id", "left")
        .groupBy(batches_df.columns)
        .agg(*count_exprs)
    )


def clear_superseded_batches(
    feed: Feed, warehouse: Warehouse, dry_run: bool = False
) -> DataFrame:
    """Purge successful batches from staging once later successful batches have restaged all of their slices.

    The current rows, high-water mark, snapshot and ledger are unaffected. Returns the ``superseded_rows`` result
    with a ``purged`` flag showing whether each batch was purged, or in a ``dry_run`` would be.
    """
    if not feed.keeps_history:
        raise ConfigurationError(f"{feed.batch_type} keeps only its last batch anyway")
    staging = warehouse.table(feed.staging_table)
    batches_df = superseded_rows(
        staging.read(), feed.slice_keys, warehouse.ledger.states()
    )
    is_superseded = F.col("status").eqNullSafe(SUCCESS) & (
        F.col("superseded_rows") == F.col("staged_rows")
    )
    batches_df = materialize(batches_df.withColumn("purged", is_superseded))
    if not dry_run:
        purge_batches([staging], batches_df.filter("purged"))
    return batches_df
