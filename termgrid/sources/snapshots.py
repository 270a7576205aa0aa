"""Atomic, snapshot-based publishing of a job's outputs.

    <root>/<output>/write=<time and id>/       immutable data files
    <root>/versions/<number>/snapshot.json     manifest listing each output's folders; written last

A table consists of the folders listed in its snapshot's manifest and is read in a single scan. A job writes to new
folders and then commits a manifest, so the previous snapshot stays current until the commit and a failed job has no
visible effect. An incremental job reuses the partitions of unchanged terms, so its cost scales with the size of the
change rather than the size of the table.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termgrid.sources import files
from termgrid.sources.tables import (
    BUCKET,
    BY_TERM,
    FLAT,
    Layout,
    parse_partition_values,
    read_folders,
    save,
)

VERSION_FORMAT = "%Y%m%dT%H%M%S.%fZ"
_MANIFEST_FILE = "snapshot.json"


class PublicationConflict(RuntimeError):
    """Raised when a concurrent job published first. No changes are visible, so the job is safe to retry."""


@dataclass
class Snapshot:
    """A published set of outputs.

    Snapshots are numbered from 1, and `version` is the publish timestamp. `settings` holds arguments that subsequent
    jobs must reuse.
    """

    spark: SparkSession
    root: str
    number: int = 0
    version: str | None = None
    outputs: dict = field(default_factory=dict)
    settings: dict = field(default_factory=dict)

    def _entry(self, name: str) -> dict:
        if name not in self.outputs:
            raise FileNotFoundError(
                f"{self.root} has no output {name}, only: {', '.join(self.outputs)}"
            )
        return self.outputs[name]

    def path(self, name: str) -> str:
        """Return the path of an output produced by a single write."""
        if "whole" not in self._entry(name):
            raise ValueError(
                f"Parts of {name} have been replaced, so it spans several folders"
            )
        return f"{self.root}/{name}/{self.outputs[name]['whole']}"

    def paths(self, name: str) -> list[str]:
        """Return an output's folder paths. They contain exactly its data, so external tools can read them directly."""
        entry = self._entry(name)
        return (
            [self.path(name)]
            if "whole" in entry
            else [f"{self.root}/{name}/{folder}" for folder in entry["folders"]]
        )

    def terms(self, name: str) -> set[str]:
        """Return the terms of a term-partitioned table, parsed from its partition paths."""
        return {
            parse_partition_values(folder)[1] for folder in self._entry(name)["folders"]
        }

    def read(self, name: str, folders: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given `folders`."""
        entry = self._entry(name)
        folders = entry["folders"] if folders is None else folders
        return read_folders(
            self.spark,
            f"{self.root}/{name}",
            folders,
            StructType.fromJson(entry["schema"]),
        )


class Draft(Snapshot):
    """An uncommitted snapshot, initialised from the current one and invisible to readers until `publish` is called."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(**vars(_latest_snapshot(spark, root)))

    def new_path(self, name: str) -> str:
        """Register and return a new path for output `name`, replacing any existing entry. It may hold any format."""
        folder = _new_folder()
        self.outputs[name] = {"whole": folder, "folders": [folder]}
        return self.path(name)

    def write(self, name: str, df: DataFrame, layout: Layout = FLAT) -> DataFrame:
        """Create or overwrite a table and return a DataFrame over the written files."""
        self.outputs.pop(name, None)
        return self.read(name, self.add(name, df, layout))

    def add(
        self,
        name: str,
        df: DataFrame,
        layout: Layout,
        overwrite_partitions: Iterable[tuple[str, ...]] = (),
    ) -> list[str]:
        """Append `df` to a table, creating it if needed, and return the written folders.

        Existing partitions whose values match a prefix in `overwrite_partitions` are dropped from the manifest. All
        writes to a table must use the same layout. Columns added by `df` read as null in the retained partitions.
        """
        folder = _new_folder()
        overwrite_prefixes = set(overwrite_partitions)
        existing_entry = self.outputs.get(name)
        save(f"{self.root}/{name}/{folder}", df, layout)
        written_folders = files.partition_folders(
            self.spark, f"{self.root}/{name}", folder, len(layout.folders)
        )

        def is_retained(partition_path: str) -> bool:
            values = parse_partition_values(partition_path)[1:]
            return overwrite_prefixes.isdisjoint(
                values[: depth + 1] for depth in range(len(values))
            )

        retained_folders = filter(
            is_retained, existing_entry["folders"] if existing_entry else []
        )
        schema = (df.drop(BUCKET) if BUCKET in layout.folders else df).schema
        entry = {
            "schema": schema.jsonValue(),
            "folders": [*retained_folders, *written_folders],
        }
        self.outputs[name] = entry if existing_entry else entry | {"whole": folder}
        return written_folders

    def replace_terms(
        self, name: str, df: DataFrame, terms: Iterable[str], layout: Layout = BY_TERM
    ) -> list[str]:
        """Overwrite the partitions for `terms` with `df`. Rows for any other term are appended."""
        return self.add(name, df, layout, [(term,) for term in terms])

    def publish(self) -> None:
        """Atomically commit the draft and set its `version` to the publish timestamp.

        The commit creates the next snapshot's folder only if it does not exist. Among jobs sharing a base snapshot,
        exactly one therefore succeeds and the others raise `PublicationConflict`.
        """
        version = _next_version(self.version)

        def write_manifest(folder: str) -> None:
            manifest = {
                "version": version,
                "outputs": self.outputs,
                "settings": self.settings,
            }
            files.write_text(
                self.spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(manifest)
            )

        # If the base snapshot has expired, its successor may have too, making that number appear unused.
        is_stale = self.number and not files.exists(
            self.spark, _version_folder(self.root, self.number)
        )
        if is_stale or not files.create_folder_atomically(
            self.spark, _version_folder(self.root, self.number + 1), write_manifest
        ):
            raise PublicationConflict(
                f"Another job published to {self.root} while this one was running"
            )
        self.number, self.version = self.number + 1, version


@contextmanager
def publication(spark: SparkSession, root: str) -> Iterator[Draft]:
    """Yield a draft and publish it if the block exits without an exception."""
    draft = Draft(spark, root)
    yield draft
    draft.publish()


def history(spark: SparkSession, root: str) -> list[Snapshot]:
    """Return all unexpired snapshots, oldest first."""
    return [
        _open(spark, root, number) for number in _list_snapshot_numbers(spark, root)
    ]


def versions(spark: SparkSession, root: str) -> list[str]:
    return [snapshot.version for snapshot in history(spark, root)]


def latest_version(spark: SparkSession, root: str) -> str | None:
    return _latest_snapshot(spark, root).version


def current_snapshot(spark: SparkSession, root: str) -> Snapshot:
    snapshot = _latest_snapshot(spark, root)
    if not snapshot.number:
        raise FileNotFoundError(f"Nothing has been published at {root}")
    return snapshot


def superseded_paths(spark: SparkSession, root: str) -> list[str]:
    """List superseded versions, then the folders only they reference. Delete in that order once no readers remain."""
    *superseded, current = history(spark, root) or [Snapshot(spark, root)]

    def get_referenced_folders(snapshot: Snapshot) -> set[tuple[str, ...]]:
        entries = snapshot.outputs.items()
        empty_writes = {
            (name, entry["whole"])
            for name, entry in entries
            if "whole" in entry and not entry["folders"]
        }
        return empty_writes | {
            (name, *folder.split("/"))
            for name, entry in entries
            for folder in entry["folders"]
        }

    active_folders = get_referenced_folders(current)
    active_writes = {folder[:2] for folder in active_folders}
    unused_folders = (
        set().union(*map(get_referenced_folders, superseded)) - active_folders
    )
    paths = {
        "/".join((root, *(folder if folder[:2] in active_writes else folder[:2])))
        for folder in unused_folders
    }
    return [
        *(_version_folder(root, snapshot.number) for snapshot in superseded),
        *sorted(paths),
    ]


def _list_snapshot_numbers(spark: SparkSession, root: str) -> list[int]:
    return [int(name) for name in files.list_names(spark, f"{root}/versions")]


def _latest_snapshot(spark: SparkSession, root: str) -> Snapshot:
    numbers = _list_snapshot_numbers(spark, root)
    return _open(spark, root, numbers[-1]) if numbers else Snapshot(spark, root)


def _open(spark: SparkSession, root: str, number: int) -> Snapshot:
    manifest_json = files.read_text(
        spark, f"{_version_folder(root, number)}/{_MANIFEST_FILE}"
    )
    return Snapshot(spark, root, number, **json.loads(manifest_json))


def _version_folder(root: str, number: int) -> str:
    return f"{root}/versions/{number:010}"


def _new_folder() -> str:
    return f"write={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _next_version(previous_version: str | None) -> str:
    """Format the current UTC time as a version, advancing it past `previous_version` in case of clock skew."""
    timestamp = datetime.now(UTC).replace(tzinfo=None)
    if previous_version:
        timestamp = max(
            timestamp,
            datetime.strptime(previous_version, VERSION_FORMAT)
            + timedelta(microseconds=1),
        )
    return timestamp.strftime(VERSION_FORMAT)
