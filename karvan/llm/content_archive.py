"""A content-addressed archive of WARC records: each payload is stored once, keyed by its SHA-256 digest.

An archive is a folder with two Parquet tables. ``heads`` holds each record's raw header bytes and payload digest, and
``payloads`` holds the deduplicated payloads. Joining them reconstructs the records byte for byte. Payloads are
bucketed by digest, so the join shuffles only the headers, and listing or filtering an archive reads no payloads.
Each later crawl appends its headers and only the payloads that aren't already stored.
"""

import json
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from karvan.errors import TableNotFoundError
from karvan.llm.frames import MIN_HOT_ROWS, by_name, find_hot_keys, unpack_row, pack_row
from karvan.operators.reshape import union_by_name
from karvan.runtime import run_concurrently, materialize, task_count
from karvan.sources.buckets import BucketSpec
from karvan.sources.files import Location, NumberedFileLog

COMPRESSION = "zstd"
SALTS_PER_TASK = 8

_PAYLOAD_COLUMNS = "digest binary, payload binary"


def compute_payload_digest(payload: Column | str) -> Column:
    """Return the payload's binary SHA-256 digest, or null for a null payload."""
    return F.unhex(F.sha2(payload, 256))


class ContentArchive:
    """A committed archive. A partially written folder has no ``layout.json`` and raises ``TableNotFoundError``."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        if not (layout := self._folder / "layout.json").exists():
            raise TableNotFoundError(f"There is no finished archive in {path}")
        self._buckets = BucketSpec(
            ["digest"], json.loads(layout.read_text())["buckets"]
        )
        self._additions = NumberedFileLog(
            self._folder / "crawls", "{:06d}.json".format, "*.json"
        )
        version = self._additions.last()
        self._crawls: dict[str, str] = (
            json.loads(self._additions[version].read_text()) if version else {}
        )

    @classmethod
    def from_records(cls, records: DataFrame, path: str) -> "ContentArchive":
        """Create an archive in a new folder from ``head`` and ``payload`` rows, as returned by ``warc.read_warc``.

        The input is read twice. All rows are preserved, including duplicates and null payloads. Other columns are
        stored with the headers, except that an existing ``digest`` column is overwritten. Empty input produces an
        empty archive.
        """
        return cls.from_parts(
            _extract_headers(records), records.select("payload"), path
        )

    @classmethod
    def from_parts(
        cls, headers: DataFrame, payloads: DataFrame, path: str
    ) -> "ContentArchive":
        """Create an archive from ``headers`` and the ``payloads`` they reference by ``digest``.

        Payloads may contain duplicates. Each task deduplicates locally before the single shuffle, so even a payload
        shared by most records is shuffled only once per task.
        """
        spark = headers.sparkSession
        folder = Location(spark, path)
        buckets = BucketSpec(["digest"], task_count(spark))
        _write(headers, _deduplicate_payloads(payloads), buckets, folder)
        (folder / "layout.json").create_text(
            json.dumps({"digest": "sha256", "buckets": buckets.count})
        )
        return cls(spark, path)

    def add_crawl(self, name: str, records: DataFrame) -> "ContentArchive":
        """Append records in the ``from_records`` schema and return the updated archive. This instance is unchanged.

        Only the digests of existing payloads are read, and they aren't shuffled. The append is atomic and idempotent:
        an existing ``name`` is a no-op, so a failed run is safe to retry. If two appends run concurrently, the later
        commit raises ``FileExistsError``, since both may have written the same payload.
        """
        latest = ContentArchive(records.sparkSession, self._folder.uri)
        if name in latest._crawls:
            return latest
        existing_digests = _prevent_broadcast(latest.payloads().select("digest"))
        new_payloads = self._buckets.deal(_deduplicate_payloads(records)).join(
            existing_digests, "digest", "left_anti"
        )
        crawls = latest._crawls | {name: f"-{uuid.uuid4().hex}"}
        _write(
            _extract_headers(records),
            new_payloads,
            self._buckets,
            self._folder,
            crawls[name],
        )
        self._additions.create(len(crawls), json.dumps(crawls))
        return ContentArchive(records.sparkSession, self._folder.uri)

    def heads(self) -> DataFrame:
        """Return the headers of all crawls. Columns missing from a crawl are filled with nulls."""
        return union_by_name(
            *(
                self._folder.spark.read.parquet((self._folder / name).uri)
                for name in self._names("heads")
            )
        )

    def payloads(self) -> DataFrame:
        pattern = (
            f"{{{','.join(self._names('payloads'))}}}" if self._crawls else "payloads"
        )
        schema = StructType.fromDDL(_PAYLOAD_COLUMNS)
        return self._buckets.read(
            self._folder.spark, schema, (self._folder.absolute() / pattern).uri
        )

    def records(self, wanted: Column | str = "true") -> DataFrame:
        """Return the records whose headers match the ``wanted`` predicate, each joined with its ``payload``.

        Payloads are verified against their digests on read. A missing or corrupt payload fails the job; use
        ``damaged_records`` to list the affected records instead.
        """
        error = F.raise_error(
            F.concat(
                F.lit("The archive has lost or altered the payload "), F.hex("digest")
            )
        )
        return unpack_row(
            self._joined(wanted),
            {"payload": F.when(_has_valid_digest(), F.col("payload")).otherwise(error)},
        )

    def damaged_records(self) -> DataFrame:
        """Return the headers whose payload is missing or doesn't match its digest."""
        return unpack_row(self._joined("true").filter(~_has_valid_digest()), {})

    def _names(self, table: str) -> list[str]:
        return [table + suffix for suffix in ("", *self._crawls.values())]

    def _joined(self, wanted: Column | str) -> DataFrame:
        headers = self.heads().filter(wanted).select(pack_row(), "digest")
        payloads = self.payloads()
        without_payload = headers.filter("digest IS NULL")
        headers = headers.filter("digest IS NOT NULL")
        hot_keys = materialize(find_hot_keys(headers, "digest", "records"))
        if hot_keys.isEmpty():
            return union_by_name(
                headers.join(_prevent_broadcast(payloads), "digest", "left"),
                without_payload,
            )

        # Salt hot keys and replicate their payloads, so no single task has to output all records for a common payload.
        num_tasks = task_count(headers.sparkSession)
        num_salts = F.least(
            F.ceil(F.col("records") / MIN_HOT_ROWS), F.lit(SALTS_PER_TASK * num_tasks)
        )
        hot_keys = F.broadcast(hot_keys.select("digest", num_salts.alias("salts")))
        salted = materialize(
            headers.join(hot_keys, "digest").selectExpr(
                "*", "monotonically_increasing_id() % salts AS salt"
            )
        )
        replicas = payloads.join(hot_keys, "digest").selectExpr(
            "digest", "payload", "explode(sequence(0, salts - 1)) AS salt"
        )
        return union_by_name(
            headers.join(hot_keys, "digest", "left_anti").join(
                _prevent_broadcast(payloads), "digest", "left"
            ),
            salted.repartition(num_tasks, "digest", "salt").join(
                _prevent_broadcast(replicas), ["digest", "salt"], "left"
            ),
            without_payload,
        )


def _extract_headers(records: DataFrame) -> DataFrame:
    with_digest = records.select(
        pack_row(), compute_payload_digest("payload").alias("digest")
    )
    return unpack_row(with_digest, by_name(["digest"])).drop("payload")


def _deduplicate_payloads(rows: DataFrame) -> DataFrame:
    payloads = rows.filter("payload IS NOT NULL").select(
        compute_payload_digest("payload").alias("digest"), "payload"
    )
    return payloads.dropDuplicates(["digest"])


def _write(
    headers: DataFrame,
    payloads: DataFrame,
    buckets: BucketSpec,
    folder: Location,
    suffix: str = "",
) -> None:
    headers_path, payloads_path = (
        (folder / f"{table}{suffix}").absolute().uri for table in ("heads", "payloads")
    )
    writes = [
        partial(headers.write.parquet, headers_path, compression=COMPRESSION),
        partial(
            buckets.write,
            buckets.deal(payloads),
            payloads_path,
            compression=COMPRESSION,
        ),
    ]
    run_concurrently(folder.spark, writes)


def _has_valid_digest() -> Column:
    return compute_payload_digest("payload").eqNullSafe(F.col("digest"))


def _prevent_broadcast(payloads: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark estimates from file size, but payloads can be 1000x larger when decompressed."""
    return payloads.hint("merge")
