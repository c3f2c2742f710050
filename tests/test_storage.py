"""Tests for warehouse tables, the batch ledger, the landing zone, inputs and exports."""

import json
import shutil
from dataclasses import replace
from datetime import date
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException

from karvan.errors import (
    ConfigurationError,
    CountMismatch,
    LandingError,
    LedgerError,
    TableNotFoundError,
    SchemaError,
)
from karvan.operators.manifests import parse_manifests
from karvan.runtime import run_concurrently, new_scratch_path
from karvan.sources import exports
from karvan.sources.files import Location
from karvan.sources.inputs import (
    CatalogTables,
    JdbcTable,
    JdbcTables,
    ParquetFolder,
    read_source,
)
from karvan.sources.landing import ExtractRequest
from karvan.sources.warehouse import Warehouse
from tests.comparing import assert_rows, read_csv

REQUEST = ExtractRequest("FACTORY_INVENTORY", "all rows", None, date(2025, 6, 5), False)
BATCH = (REQUEST.batch_type, 1)


def test_failed_write_or_audit_leaves_table_unchanged(spark, warehouse):
    def fail_audit(written_df):
        raise CountMismatch(f"{written_df.count()} rows")

    table = warehouse.table("numbers")
    with pytest.raises(TableNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(CountMismatch, match="5 rows"):
        table.replace(spark.range(5), fail_audit)
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(5, numPartitions=1).selectExpr("10 div (id - 3) as id")
        )
    assert_rows(table.read(), [(0,), (1,)])
    assert table.unused_folders() == []


def test_overwriting_table_from_itself_preserves_existing_reads(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 10 as id"))
    assert_rows(table.read(), [(10,), (11,)])
    assert_rows(original_df, [(0,), (1,)])
    assert len(table.unused_folders()) == 1


def test_parts_are_replaced_and_dropped_by_label(spark, warehouse):
    table = warehouse.table("numbers")
    table.put("a", spark.range(0, 1))
    table.put("b", spark.range(1, 2))
    table.put("b", spark.range(2, 3).selectExpr("id", "'new' as note"))
    assert_rows(table.read(), [(0, None), (2, "new")])
    table.drop_parts(["a", "b"])
    assert_rows(table.read(), [])


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    warehouse.table("numbers").replace(spark.range(3))
    shutil.copytree(tmp_path / "warehouse", tmp_path / "elsewhere")
    copied_df = Warehouse(spark, str(tmp_path / "elsewhere")).table("numbers").read()
    assert copied_df.count() == 3
    assert all("/elsewhere/" in path for path in copied_df.inputFiles())


def test_concurrent_writer_cannot_overwrite_first_commit(spark, warehouse):
    table = warehouse.table("numbers")
    with pytest.raises(FileExistsError):
        table.replace(
            spark.range(1), lambda _: warehouse.table("numbers").replace(spark.range(3))
        )
    assert table.read().count() == 3


def test_ledger_allocates_unique_ids_and_keeps_latest_status(spark, warehouse):
    ledger = warehouse.ledger
    assert ledger.states().count() == 0
    ledger.reserve_through(2**40)
    ids = run_concurrently(spark, [lambda: ledger.start("TARGET", "a test")] * 6)
    assert sorted(ids) == [2**40 + n for n in range(1, 7)]
    ledger.finish(ids[0], "FAILED", "first try")
    ledger.finish(ids[0], "SUCCESS", 'second "try"\nدوم')
    assert_rows(
        ledger.states(ids[0]).select("status", "message"),
        [("SUCCESS", 'second "try"\nدوم')],
    )
    assert (
        ledger.states().filter("status = 'RUNNING' and started_at is not null").count()
        == 5
    )


def test_next_id_and_current_version_use_hints_to_avoid_directory_listing(
    spark, warehouse, tmp_path, monkeypatch
):
    table = warehouse.table("numbers")
    listed = []
    list_folder = Location._matches
    for number in (1, 2, 3):
        warehouse.ledger.start("TARGET")
        table.annotate(number=number)
    monkeypatch.setattr(
        Location,
        "_matches",
        lambda path, glob: listed.append(path.name) or list_folder(path, glob),
    )
    # Simulate stale hint files, then corrupt ones.
    for batch_id, hint, expected_folders in [
        (4, "1", {"reserved"}),
        (5, "", {"reserved", "calls", "numbers"}),
    ]:
        for hint_path in tmp_path.rglob("_last"):
            Location(spark, str(hint_path)).write_text(hint)
        assert (
            warehouse.ledger.start("TARGET"),
            table.version().number,
            set(listed),
        ) == (batch_id, 3, expected_folders)


def test_ledger_rejects_blank_arguments_and_unknown_batch_id(warehouse):
    batch_id = warehouse.ledger.start("TARGET")
    with pytest.raises(LedgerError):
        warehouse.ledger.start(" ")
    with pytest.raises(LedgerError):
        warehouse.ledger.finish(batch_id, "")
    with pytest.raises(LedgerError):
        warehouse.ledger.finish(batch_id + 1, "SUCCESS")


def test_keyboard_interrupt_is_recorded_as_failure(warehouse):
    batch_id = warehouse.ledger.start("TARGET")
    with pytest.raises(KeyboardInterrupt), warehouse.ledger.recording_failure(batch_id):
        raise KeyboardInterrupt
    assert_rows(
        warehouse.ledger.states().select("status", "message"),
        [("FAILED", "Process interrupted by user")],
    )


def test_every_request_parameter_changes_fingerprint():
    changes = {
        "batch_type": "x",
        "query": "x",
        "since": date.min,
        "snapshot_date": date.min,
        "single_date": True,
    }
    fingerprints = {
        replace(REQUEST, **{name: value}).fingerprint for name, value in changes.items()
    }
    assert len(fingerprints - {REQUEST.fingerprint}) == len(changes)


def test_landed_extract_is_reused_only_for_same_request(frame, warehouse):
    first_df, second_df = (
        frame("factory_id bigint, lot string", [row]) for row in [(1, "007"), (2, None)]
    )
    landing = warehouse.landing
    assert not landing.land(first_df, REQUEST, 1)
    assert landing.land(second_df, REQUEST, 1)
    assert_rows(landing.read(*BATCH), [(1, "007")])
    assert landing.manifest(*BATCH)["column_names"] == ["factory_id", "lot"]
    parsed_df = parse_manifests(landing.manifests()).select(
        "batch_type", "batch_id", "row_count", "reusable"
    )
    assert_rows(parsed_df, [(*BATCH, 1, True)])

    assert not landing.land(second_df, REQUEST, 1, force=True)
    assert_rows(landing.read(*BATCH), [(2, None)])
    assert not landing.land(first_df, replace(REQUEST, single_date=True), 1)


def test_missing_incomplete_or_corrupt_landed_extract_is_rejected(
    spark, warehouse, tmp_path
):
    landing = warehouse.landing
    with pytest.raises(LandingError):
        landing.read(*BATCH)
    landing.land(spark.range(2), REQUEST, 1)
    manifest = landing.manifest(*BATCH)
    manifest_path = next(tmp_path.rglob("manifest.json"))
    # Deliberately corrupted manifests and the error each should raise.
    cases = [
        (json.dumps(manifest | {"row_count": 99}), CountMismatch),
        (json.dumps(manifest | {"status": "EXTRACTING"}), LandingError),
        (json.dumps(manifest | {"folder": "rows-gone"}), LandingError),
        (json.dumps(manifest)[:-5], LandingError),
    ]
    for manifest_json, expected_error in cases:
        Location(spark, str(manifest_path)).write_text(manifest_json)
        with pytest.raises(expected_error):
            landing.read(*BATCH)
        assert not landing.land(spark.range(2), REQUEST, 1)


def test_retire_deletes_only_data_landed_by_current_run(spark, tmp_path):
    previous_landing, current_landing = (
        Warehouse(spark, str(tmp_path)).landing for _ in range(2)
    )
    previous_landing.land(spark.range(2), REQUEST, 1)
    current_landing.land(spark.range(2), REQUEST, 2)
    for batch_id in (1, 2):
        current_landing.retire(REQUEST.batch_type, batch_id)
        with pytest.raises(LandingError):
            current_landing.read(REQUEST.batch_type, batch_id)
    assert [folder.parent.name for folder in tmp_path.rglob("rows-*")] == ["1"]
    assert current_landing.unused_folders() == [
        f"file:{folder}" for folder in tmp_path.rglob("rows-*")
    ]


def test_read_source_binds_parameters_and_validates_schema(frame):
    inputs = {"lots": frame("id int, lot string", [(1, "a"), (None, "x' OR '1' = '1")])}
    query = "SELECT * FROM {source} WHERE lot = :lot"
    assert_rows(
        read_source(inputs, "lots", "id bigint", query, {"lot": "x' OR '1' = '1"}),
        [(None,)],
    )
    assert read_source(inputs, "lots", "lot string, id bigint").dtypes == [
        ("lot", "string"),
        ("id", "bigint"),
    ]
    with pytest.raises(SchemaError, match="qty"):
        read_source(inputs, "lots", "id int, qty bigint")


def test_folder_and_catalog_sources_list_and_read_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "dim_center.parquet"))
    spark.sql("CREATE DATABASE erp")
    spark.range(3).write.saveAsTable("erp.dim_center")
    for inputs in (ParquetFolder(spark, str(tmp_path)), CatalogTables(spark, "erp")):
        assert list(inputs) == ["dim_center"]
        assert inputs["dim_center"].count() == 3
        assert "dim_other" not in inputs


def test_jdbc_read_is_partitioned_by_column():
    mock_spark = MagicMock()
    stock_table = JdbcTable(
        "dbo.stock", "fact_date", (date(2025, 1, 1), date(2025, 7, 1)), splits=12
    )
    # Dummy URL and user; no connection is opened.
    JdbcTables(
        mock_spark,
        "jdbc:example://host/db",
        {"inventory_fact": stock_table},
        user="reader",
    )["inventory_fact"]
    mock_spark.read.format("jdbc").options.assert_called_once_with(
        url="jdbc:example://host/db",
        user="reader",
        dbtable="dbo.stock",
        fetchsize="10000",
        partitionColumn="fact_date",
        lowerBound="2025-01-01",
        upperBound="2025-07-01",
        numPartitions="12",
    )
    with pytest.raises(ConfigurationError):
        JdbcTable("dbo.stock", "fact_date").options()


def test_csv_export_is_sorted_and_round_trips(frame, tmp_path):
    names = {10: "قرص روی", 2: ' padded, "quoted" ', 1: "two\nlines"}
    exports.write_csv(
        frame("id int, name string", names.items()),
        str(tmp_path / "out"),
        ["name"],
        ["id"],
    )
    assert read_csv(tmp_path / "out") == [{"name": names[key]} for key in (1, 2, 10)]
    assert [exports.sanitize_filename(name) for name in ("../a b", "high-2", "/")] == [
        "a_b",
        "high-2",
        "unnamed",
    ]


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "rows").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    mock_spark = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    for mock_spark.sparkContext.master in ("yarn", "k8s://example"):
        with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
            new_scratch_path(mock_spark, "rows")
