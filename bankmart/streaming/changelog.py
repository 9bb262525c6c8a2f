"""An append-only change log with one commit marker per micro-batch.

``foreachBatch`` delivers a batch at least once: after a crash the same batch id
is replayed.  Each batch writes its rows to a fresh attempt folder and then
publishes a marker naming that folder; a replayed batch finds its marker and
does nothing, and an attempt without a marker is never read.  Readers union the
committed folders, so a run that stops and restarts neither loses nor doubles
a batch.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bankmart.sources.store import exists, list_names, read_text, write_text


class ChangeLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{batch_id:020d}"

    def committed(self, batch_id: int) -> bool:
        return exists(self.spark, self._marker(batch_id))

    def append(self, batch_id: int, rows: DataFrame) -> bool:
        """Write ``rows`` as batch ``batch_id`` unless that batch is already committed."""
        if self.committed(batch_id):
            return False
        path = f"{self.root}/batches/{batch_id:020d}/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(path)
        write_text(self.spark, self._marker(batch_id), path)
        return True

    def _committed(self, after: int) -> dict[int, str]:
        """Folders of the batches committed after batch ``after``."""
        numbers = sorted(int(n) for n in list_names(self.spark, f"{self.root}/_commits") if n.isdigit())
        return {n: read_text(self.spark, self._marker(n)) for n in numbers if n > after}

    def _snapshot(self) -> dict:
        text = read_text(self.spark, f"{self.root}/_snapshot.json")
        return json.loads(text) if text else {"upto": -1, "path": None}

    def _state(self) -> tuple[int, list[str]]:
        """The last batch to be read and the folders that hold everything up to it.

        The snapshot is looked up once and the batches are listed once, so neither a
        commit nor a compaction in between can double or hide a batch.
        """
        snap = self._snapshot()
        batches = self._committed(snap["upto"])
        return max(batches, default=snap["upto"]), [p for p in (snap["path"], *batches.values()) if p]

    def _load(self, paths: list[str], schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, schema) -> DataFrame:
        """The snapshot (if any) plus every committed batch after it."""
        return self._load(self._state()[1], schema)

    def compact(self, schema, reduce: Callable[[DataFrame], DataFrame]) -> None:
        """Fold the snapshot and the committed batches into a new snapshot.

        ``reduce`` must be the same reduction readers apply (latest version per key,
        or a sum per group), so reading after compaction gives the same answer while
        touching one snapshot instead of every batch.  Old folders are left in place.
        """
        upto, paths = self._state()
        if not paths:
            return
        path = f"{self.root}/snapshots/{upto:020d}/{uuid.uuid4().hex}"
        reduce(self._load(paths, schema)).write.mode("errorifexists").parquet(path)
        write_text(self.spark, f"{self.root}/_snapshot.json", json.dumps({"upto": upto, "path": path}))
