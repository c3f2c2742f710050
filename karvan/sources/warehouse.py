"""Warehouse layout: staging tables, snapshots, landed extracts and the ledger under a single root folder."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from karvan.operators.reshape import union_by_name
from karvan.runtime import new_scratch_path
from karvan.sources.files import Location
from karvan.sources.inputs import ParquetFolder
from karvan.sources.landing import LandingZone
from karvan.sources.ledger import Ledger
from karvan.sources.tables import Table


class Warehouse:
    """A warehouse stored at ``root``. Defaults to a new, empty one in the cluster's scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._root = Location(
            spark, root or new_scratch_path(spark, "warehouse")
        ).absolute()
        self.ledger = Ledger(self._root / "ledger")
        self.landing = LandingZone(self._root / "landing")

    def table(self, name: str) -> Table:
        return Table(self._root / f"tables/{name}")

    def mismatches(self, batch_id: int) -> Location:
        """Return the location for the mismatched rows of a batch that fails validation."""
        return self._root / f"mismatches/{batch_id}"

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint path. It is stored with the tables, since neither is valid without the other."""
        return (self._root / f"checkpoints/{stream_name}").uri

    def adopt(self, source: ParquetFolder, *table_names: str) -> "Warehouse":
        """Import staging tables, snapshots, ``batch_events`` or ``extract_manifests`` from earlier loads.

        The source data is never modified, and new batch ids start above its highest id. Existing tables are skipped.
        This is a no-op for a warehouse that started with its own loads: its batch ids collide with those of the
        earlier loads, so the imported records would invalidate the wrong batches.
        """
        if self.ledger.began_empty():
            return self
        metadata_tables = {
            "batch_events": self.ledger.history,
            "extract_manifests": self.landing.imported_manifests,
        }
        target_tables = {
            name: metadata_tables.get(name) or self.table(name) for name in table_names
        }
        source_dfs = {
            name: source[name]
            for name, table in target_tables.items()
            if not table.exists()
        }
        if source_dfs:
            batch_ids_df = union_by_name(
                *(df.select("batch_id") for df in source_dfs.values())
            )
            max_batch_id = batch_ids_df.agg(F.max("batch_id")).first()[0] or 0
            self.ledger.reserve_through(max_batch_id)
            for name, df in source_dfs.items():
                target_tables[name].create(
                    df.schema, source.path(name), adopted_through=max_batch_id
                )
        return self
