"""Landing zone for source extracts, saved with a manifest so that a restarted load need not re-read the source."""

import hashlib
import json
from contextlib import suppress
from dataclasses import asdict, astuple, dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.errors import ReconciliationError, LandingError
from karvan.operators.fingerprints import (
    CopyCheck,
    Fingerprint,
    compare_copy,
    fingerprint,
)
from karvan.operators.manifests import (
    COMPLETE_STATUS,
    SOURCE_VERIFIED,
    STAGING_VERIFIED,
)
from karvan.runtime import create_report_df, write_parquet
from karvan.schemas import TABLE_SCHEMAS
from karvan.sources.files import Location, OwnLocation
from karvan.sources.tables import Audit, Table

EXTRACTING, RETIRED = "EXTRACTING", "RETIRED"

_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class ExtractRequest:
    """The parameters that determine which rows an extract contains."""

    batch_type: str
    query: str
    since: date | None
    snapshot_date: date
    single_date: bool
    changes_only: bool = False

    @property
    def fingerprint(self) -> str:
        # Omit changes_only when unset to stay compatible with the hashes stored in existing ledgers and manifests.
        values = astuple(self) if self.changes_only else astuple(self)[:-1]
        return hashlib.sha256(json.dumps(values, default=str).encode()).hexdigest()

    def to_json(self) -> dict:
        return {
            name: str(value) if isinstance(value, date) else value
            for name, value in asdict(self).items()
        }

    @classmethod
    def from_json(cls, fields: dict) -> "ExtractRequest":
        dates = {
            name: fields[name] and date.fromisoformat(fields[name])
            for name in ("since", "snapshot_date")
        }
        return cls(**fields | dates)


class LandingZone:
    """One folder per batch type and batch id, each with a ``manifest.json`` and the rows as Parquet."""

    def __init__(self, folder: Location):
        self._folder = folder
        self.imported_manifests = Table(folder / "imported_manifests")
        self._landed_in_this_run: dict[tuple[str, int], list[OwnLocation]] = {}

    def manifest(self, batch_type: str, batch_id: int) -> dict:
        """Return a batch's manifest, or an empty dict if it is missing or truncated."""
        manifest_file = self._batch_folder(batch_type, batch_id) / _MANIFEST
        try:
            manifest = (
                json.loads(manifest_file.read_text()) if manifest_file.exists() else {}
            )
        except ValueError:
            return {}
        return manifest if isinstance(manifest, dict) else {}

    def manifests(self, batch_key: tuple[str, int] | None = None) -> DataFrame:
        """Return raw manifest JSON for ``parse_manifests``, optionally filtered to one batch type and ID."""
        spark = self._folder.spark
        folder = self._batch_folder(*batch_key) if batch_key else self._folder
        manifests_df = create_report_df(spark, [], TABLE_SCHEMAS["extract_manifests"])
        if folder.exists():
            files_df = spark.read.text(
                folder.uri,
                wholetext=True,
                pathGlobFilter=_MANIFEST,
                recursiveFileLookup=True,
            )
            manifests_df = files_df.selectExpr(
                "try_cast(split_part(_metadata.file_path, '/', -2) as bigint) as batch_id",
                "split_part(_metadata.file_path, '/', -3) as batch_type",
                "value as manifest_json",
            )
        if self.imported_manifests.exists():
            imported_df = self.imported_manifests.read()
            if batch_key:
                imported_df = imported_df.filter(
                    (F.col("batch_type") == batch_key[0])
                    & (F.col("batch_id") == batch_key[1])
                )
            manifests_df = manifests_df.unionByName(
                imported_df.join(manifests_df, ["batch_id", "batch_type"], "left_anti")
            )
        return manifests_df

    def land(
        self,
        source_df: DataFrame,
        request: ExtractRequest,
        batch_id: int,
        force: bool = False,
        verify: Audit[Fingerprint] | None = None,
    ) -> bool:
        """Write and verify an extract. Return True if an existing intact extract was reused instead.

        The source is read a second time, independently of the write, and reconciled with the landed data by row count
        and checksum. ``verify`` overrides that check. Data that fails reconciliation is deleted.
        """
        batch_key = (request.batch_type, batch_id)
        if not force and self.is_intact(request, batch_id):
            return True

        target = self._batch_folder(*batch_key).new_folder("rows")
        self._landed_in_this_run.setdefault(batch_key, []).append(target)
        manifest = {
            "status": EXTRACTING,
            "batch_type": request.batch_type,
            "batch_id": batch_id,
            "extract_query_hash": request.fingerprint,
            "parameters": request.to_json(),
            "created_at": datetime.now(UTC).isoformat(),
            "column_names": source_df.columns,
            "schema": source_df.schema.toDDL(),
            "folder": target.name,
        }
        self._save(*batch_key, manifest)
        landed_df = write_parquet(source_df, target.uri)
        try:
            verified = (
                verify(landed_df)
                if verify
                else compare_copy(source_df, landed_df).require("source", "landing")
            )
        except ReconciliationError:
            target.remove()
            raise
        metrics = {
            "row_count": verified.rows,
            "source_row_count": verified.rows,
            "checksum": str(verified.checksum),
        }
        self._save(
            *batch_key,
            manifest
            | metrics
            | {"status": COMPLETE_STATUS, "last_verified_step": SOURCE_VERIFIED},
        )
        return False

    def is_intact(self, request: ExtractRequest, batch_id: int) -> bool:
        """Return whether the batch has a verified extract for this exact request that still matches its manifest."""
        if (
            self.manifest(request.batch_type, batch_id).get("extract_query_hash")
            == request.fingerprint
        ):
            with suppress(LandingError, ReconciliationError):
                self.read(request.batch_type, batch_id)
                return True
        return False

    def open(self, batch_type: str, batch_id: int) -> DataFrame:
        """Open a verified extract without revalidating it. The caller must validate what it reads with ``check``."""
        manifest = self.manifest(batch_type, batch_id)
        if not _is_reusable(manifest):
            raise LandingError(
                f"{batch_type} batch {batch_id} has no verified landing; extract it first"
            )
        folder = self._batch_folder(batch_type, batch_id) / manifest["folder"]
        if not folder.exists():
            raise LandingError(
                f"The landed rows of {batch_type} batch {batch_id} are gone; extract it again"
            )
        return self._folder.spark.read.schema(manifest["schema"]).parquet(folder.uri)

    def read(self, batch_type: str, batch_id: int) -> DataFrame:
        """Read a verified extract, raising an error if its data no longer matches the manifest."""
        df = self.open(batch_type, batch_id)
        self.check(batch_type, batch_id, fingerprint(df)).require("manifest", "landing")
        return df

    def check(self, batch_type: str, batch_id: int, actual: Fingerprint) -> CopyCheck:
        """Compare the manifest's fingerprint with ``actual``. Without a stored checksum, only compare row counts."""
        manifest = self.manifest(batch_type, batch_id)
        expected = actual._replace(
            rows=manifest["row_count"],
            checksum=int(manifest.get("checksum", actual.checksum)),
        )
        return CopyCheck(expected, actual)

    def retire(self, batch_type: str, batch_id: int) -> None:
        """Mark an extract as retired once its data is safely staged. The manifest is kept as a record of the counts.

        Data landed by this run is deleted. Data from earlier runs is reported by ``unused_folders``.
        """
        updates = {"status": RETIRED, "last_verified_step": STAGING_VERIFIED}
        self._save(batch_type, batch_id, self.manifest(batch_type, batch_id) | updates)
        for folder in self._landed_in_this_run.pop((batch_type, batch_id), []):
            folder.remove()

    def unused_folders(self) -> list[str]:
        """List the data folders of retired or superseded extracts, which a retention job may delete."""
        unused_paths = []
        for path in self._folder.find("*/[0-9]*/rows-*"):
            batch_type, batch_id, folder_name = path.split("/")[-3:]
            manifest = self.manifest(batch_type, int(batch_id))
            if (
                manifest.get("status") == RETIRED
                or manifest.get("folder", folder_name) != folder_name
            ):
                unused_paths.append(path)
        return unused_paths

    def _batch_folder(self, batch_type: str, batch_id: int) -> Location:
        return self._folder / f"{batch_type}/{batch_id}"

    def _save(self, batch_type: str, batch_id: int, manifest: dict) -> None:
        manifest_file = self._batch_folder(batch_type, batch_id) / _MANIFEST
        manifest_file.write_text(json.dumps(manifest, indent=2))


def _is_reusable(manifest: dict) -> bool:
    is_verified = manifest.get("last_verified_step") in (
        SOURCE_VERIFIED,
        STAGING_VERIFIED,
    )
    return (
        is_verified
        and manifest.get("status") == COMPLETE_STATUS
        and bool(manifest.get("extract_query_hash"))
    )
