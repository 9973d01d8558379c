"""A crash-safe, versioned Parquet table that jobs update in batches."""

import re
from collections.abc import Callable, Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.measures import is_true
from parcelloom.operators.joins import lookup_join, filter_by_key_ranges
from parcelloom.operators.records import latest_per_key
from parcelloom.sources.storage import StoragePath
from parcelloom.workspace import materialize, scratch_scope

_COMMIT_MARKER = "_COMPLETE"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_SINCE = "since"


def _validate_batch_id(batch_id: str) -> str:
    if not re.fullmatch(r"\w[\w.-]*", batch_id):
        raise ValueError(
            f"a batch name holds letters, digits, '_', '.' and '-': {batch_id!r}"
        )
    return batch_id


class _Version(NamedTuple):
    number: int
    kind: str
    batch: str

    @classmethod
    def from_folder(cls, folder: str) -> "_Version":
        number, kind, batch_id = folder.split(".", 2)
        return cls(int(number), kind, batch_id)

    @property
    def folder(self) -> str:
        return f"{self.number:08d}.{self.kind}.{self.batch}"

    @property
    def covers(self) -> range:
        """The range of version numbers whose changes are included in this folder."""
        start_by_kind = {_SNAPSHOT: 0, _CHANGES: self.number}
        start = (
            start_by_kind[self.kind]
            if self.kind in start_by_kind
            else int(self.kind.removeprefix(_SINCE))
        )
        return range(start, self.number + 1)


class StoredTable:
    """A keyed, merge-on-read table stored as one Parquet folder per committed batch.

    Each folder holds a full snapshot or only the rows changed by its batch, so write volume scales
    with the batch rather than the table. A commit marker makes the folder visible, which hides
    partial writes. The folder name includes the batch ID, which makes retries idempotent.

    Once more than `compact_after` folders cover a similar number of batches, the next batch
    compacts them into its own folder and leaves older ones untouched, so each row is rewritten only
    a logarithmic number of times. Files are sorted by key to enable data skipping on lookups.

    Only one writer is supported at a time. The writer specifies `keys`; readers get them from the
    schema metadata. A table without keys can only be replaced and stores no metadata columns.
    An instance sees the versions committed before it was opened, plus its own writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._keys = list(keys)
        self._compact_after = compact_after
        self._schema = None
        self._versions = [
            _Version.from_folder(marker.split("/")[-2])
            for marker in self._root.glob(f"*/{_COMMIT_MARKER}")
        ]

    @property
    def last_batch(self) -> str | None:
        """The ID of the last committed batch, or None if the table does not exist yet."""
        return self._versions[-1].batch if self._versions else None

    def has_applied(self, batch_id: str) -> bool:
        return any(version.batch == batch_id for version in self._versions)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to `only` on its subset of the keys."""
        df = self._history(self._live_versions())
        if only is not None:
            df = filter_by_key_ranges(df, only, only.columns[0])
            df = lookup_join(df, only, only.columns, "left_semi")
        if "_version" not in df.columns:
            return df
        if len(self._live_versions()) > 1:
            keys = df.schema["_version"].metadata["keys"]
            df = latest_per_key(df, keys, ["_version"])
        return df.filter(~F.col("_deleted")).drop("_version", "_deleted")

    def replace(self, df: DataFrame, batch_id: str) -> None:
        """Overwrite the table contents with `df`."""
        if not self.has_applied(batch_id):
            self._commit(self._stamp(df) if self._keys else df, _SNAPSHOT, batch_id)

    def upsert(
        self, df: DataFrame, batch_id: str, delete_flag: str | None = None
    ) -> None:
        """Upsert `df`, which must have one row per key.

        Rows whose `delete_flag` column is true delete their key instead. That column is not stored.
        """
        if self.has_applied(batch_id):
            return
        if not self._keys:
            raise ValueError("a table must be opened with its keys to be updated")
        changes = self._stamp(df, delete_flag)
        if versions_to_compact := self._due_for_folding():
            self._fold(versions_to_compact, changes, batch_id)
        else:
            self._commit(changes, _CHANGES, batch_id)

    def merge(
        self,
        df: DataFrame,
        batch_id: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        receipts: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Merge `df`, whose keys must be non-null, into the table. Other keys are unchanged.

        `merge_fn` receives the union of `df` and the stored rows with matching keys, and returns
        one row per key. `df` is read twice, so it should be file-backed. That also gives Spark its
        size, so a small batch can filter the table without shuffling it.

        `receipts` record the batch's processed inputs, such as files or message IDs. They are
        committed atomically with the batch.
        """
        if self.has_applied(batch_id):
            return
        for kind, inputs in (receipts or {}).items():
            inputs.write.parquet(
                f"{self._root}/receipts/{kind}/{_validate_batch_id(batch_id)}",
                "overwrite",
            )
        if self._versions:
            df = df.unionByName(self.read(only=df.select(*self._keys)))
        self.upsert(merge_fn(df), batch_id)

    def receipts(self, kind: str) -> DataFrame | None:
        """Return the processed inputs of this `kind` across committed batches, or None."""
        committed_ids = {version.batch for version in self._versions}
        receipt_paths = self._root.glob(f"receipts/{kind}/*")
        committed_paths = [
            path for path in receipt_paths if path.rpartition("/")[2] in committed_ids
        ]
        return self._spark.read.parquet(*committed_paths) if committed_paths else None

    def without_receipt(self, df: DataFrame, kind: str, key: str) -> DataFrame:
        """Return the rows of `df` not yet recorded in `receipts`. `key` must be non-null."""
        if (processed := self.receipts(kind)) is None:
            return df
        return lookup_join(
            df, filter_by_key_ranges(processed, df, key), key, "left_anti"
        )

    def superseded_folders(self) -> list[str]:
        """List folders whose Parquet files are no longer read and can be expired by retention rules.

        Their commit markers must be retained because they record which batches were applied.
        """
        superseded = sorted(set(self._versions) - set(self._live_versions()))
        return [f"{self._root}/{version.folder}" for version in superseded]

    def _live_versions(self) -> list[_Version]:
        live_versions, end = [], len(self._versions)
        while end:
            live_versions.insert(0, self._versions[end - 1])
            end = live_versions[0].covers.start
        return live_versions

    def _due_for_folding(self) -> list[_Version]:
        """Select the newest live versions to compact, cascading through over-full size tiers."""
        remaining, to_compact = self._live_versions(), []
        while True:
            batch_count = 1 + sum(len(version.covers) for version in to_compact)
            tier = list(
                takewhile(
                    lambda version: len(version.covers) <= batch_count,
                    reversed(remaining),
                )
            )
            if len(tier) <= self._compact_after:
                return to_compact
            remaining, to_compact = remaining[: -len(tier)], tier[::-1] + to_compact

    def _fold(
        self, versions: list[_Version], changes: DataFrame, batch_id: str
    ) -> None:
        start_version = versions[0].covers.start
        df = self._history(versions).unionByName(changes)
        df = latest_per_key(df, self._keys, ["_version"])
        # Retain tombstones while an older folder may still contain the deleted key.
        df = df if start_version else df.filter(~F.col("_deleted"))
        with scratch_scope():
            partitioned_df = materialize(df).repartitionByRange(*self._keys)
            self._commit(
                partitioned_df,
                f"{_SINCE}{start_version}" if start_version else _SNAPSHOT,
                batch_id,
            )

    def _history(self, versions: list[_Version]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"{self._root} holds no complete version")
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(
            *[f"{self._root}/{version.folder}" for version in versions]
        )

    def _stamp(self, df: DataFrame, delete_flag: str | None = None) -> DataFrame:
        return df.select(
            *[column for column in df.columns if column != delete_flag],
            F.lit(len(self._versions)).alias("_version", metadata={"keys": self._keys}),
            (is_true(delete_flag) if delete_flag else F.lit(False)).alias("_deleted"),
        )

    def _commit(self, df: DataFrame, kind: str, batch_id: str) -> None:
        version = _Version(len(self._versions), kind, _validate_batch_id(batch_id))
        version_path = self._root / version.folder
        sorted_df = df.sortWithinPartitions(*self._keys) if self._keys else df
        sorted_df.write.mode("overwrite").parquet(str(version_path))
        (version_path / _COMMIT_MARKER).touch()
        self._versions.append(version)
        self._schema = df.schema
