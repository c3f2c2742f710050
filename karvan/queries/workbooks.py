"""Queries for inspecting factory delivery workbooks: file listings, load results and rejected data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from karvan.operators import delivery_sheets
from karvan.runtime import materialize, new_scratch_path
from karvan.sources import workbooks
from karvan.sources.archives import WORKBOOK_SUFFIXES, extract_archive_members
from karvan.sources.exports import write_json
from karvan.sources.inputs import ParquetFolder

log = logging.getLogger(__name__)


def list_archive_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the delivery workbooks in the archives, with their factories.

    Unreadable archives are reported in ``unreadable_archives_json``. Logs an error if no workbook is found.
    """
    columns = [*workbooks.FILE, "file_name", "size_bytes", "factory"]
    listing = materialize(
        _load_delivery_files(spark, data_dir, unpack=()).select(*columns)
    )
    unreadable = listing.filter("member_path is null").select("archive_id")
    write_json(
        unreadable,
        f"{output or new_scratch_path(spark, 'listing')}/unreadable_archives_json",
    )
    members = listing.filter("member_path is not null")
    if members.isEmpty():
        log.error("The archives hold no delivery workbook")
    return members


def audit_expected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the workbooks in the archives with those from the previous load."""
    previous_files = ParquetFolder(spark, data_dir)["stg_deliveries"].selectExpr(
        "source_file as file_name"
    )
    return delivery_sheets.audit_files(
        _load_delivery_files(spark, data_dir, unpack=()), previous_files
    )


def match_workbook_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the named table that matches each workbook's factory, allowing for spelling differences."""
    return delivery_sheets.find_matching_tables(_load_delivery_files(spark, data_dir))


def workbook_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra, repaired and duplicate headers in each workbook's delivery table."""
    return delivery_sheets.check_headers(_load_delivery_files(spark, data_dir))


def read_workbook_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells of every named table in the workbooks, with their headers and types."""
    return workbooks.read_tables(_load_delivery_files(spark, data_dir))


def read_workbook_sheets(
    spark: SparkSession,
    data_dir: str,
    sheet_name: str | None = None,
    header_row: int = 8,
    output: str | None = None,
) -> DataFrame:
    """Read the cells below the header row of one sheet per workbook.

    Files that produce no cells are reported in ``skipped_json``.
    """
    blocks = workbooks.extract_sheet_blocks(
        _load_delivery_files(spark, data_dir), sheet_name, header_row
    )
    parsed_sheets = materialize(workbooks.read_sheets(blocks))
    skipped = workbooks.build_sheet_report(parsed_sheets).filter("outcome != 'loaded'")
    write_json(skipped, f"{output or new_scratch_path(spark, 'sheets')}/skipped_json")
    return workbooks.sheet_cells(parsed_sheets)


def workbook_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery file's load status, with its row count or skip reason."""
    files = _load_delivery_files(spark, data_dir).filter("member_path is not null")
    return delivery_sheets.build_load_report(delivery_sheets.read_deliveries(files))


def rejected_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity, month and date cells rejected during staging, for the factories to correct."""
    return delivery_sheets.find_rejected_cells(_load_delivery_files(spark, data_dir))


def _load_delivery_files(
    spark: SparkSession, data_dir: str, unpack: tuple[str, ...] = WORKBOOK_SUFFIXES
) -> DataFrame:
    archives = ParquetFolder(spark, data_dir)["delivery_archives"]
    return delivery_sheets.find_delivery_files(
        extract_archive_members(archives, unpack)
    )
