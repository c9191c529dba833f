"""Version manifests for Parquet tables. Publishing a manifest commits a load to the table."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from tidemark.storage import Storage


class BatchId(NamedTuple):
    """A batch's writer and sequence number. A table commits each batch ID at most once."""

    writer: str
    number: int


@dataclass(frozen=True)
class Version:
    """Table state after a load. Version 0 precedes the first load. Data files are discovered by Spark, not listed.

    loads: the load folders that make up the table, mapped to their original partition counts.
    replaced: the partitions of those loads, as `<load>/<partition>`, that have since been rewritten.
    upserted: for a version created by an upsert, the load that contains its batch and the merge key.
    progress: the last batch number of each writer that supplied one.
    """

    number: int = 0
    schema: Mapping | None = None
    key: str | None = None
    partition_by: str | None = None
    loads: Mapping[str, int] = field(default_factory=dict)
    replaced: list[str] = field(default_factory=list)
    upserted: tuple[str, str] | None = None
    progress: Mapping[str, int] = field(default_factory=dict)

    def has(self, batch_id: BatchId | None) -> bool:
        return (
            batch_id is not None
            and self.progress.get(batch_id.writer, -1) >= batch_id.number
        )

    def changed(
        self, added: Mapping[str, int], replaced: Iterable[str] = ()
    ) -> Version:
        """Return a copy with the `added` loads and without the `replaced` partitions, dropping fully replaced loads."""
        load_by_partition = {
            partition: partition.partition("/")[0]
            for partition in (*self.replaced, *replaced)
        }
        replaced_counts = Counter(load_by_partition.values())
        loads = {
            load: count
            for load, count in {**self.loads, **added}.items()
            if count > replaced_counts[load]
        }
        return replace(
            self,
            loads=loads,
            replaced=[
                partition
                for partition, load in load_by_partition.items()
                if load in loads
            ],
        )


class VersionLog:
    """Stores one JSON manifest per version in `folder`. Files are numbered because a rename must not overwrite."""

    def __init__(self, storage: Storage, folder: str):
        self._storage = storage
        self._folder = folder

    def latest(self) -> Version:
        path = self._storage.last_match(f"{self._folder}/*.json")
        return self._load(path) if path else Version()

    def get(self, number: int) -> Version:
        return self._load(self._path(number)) if number else Version()

    def add(self, version: Version) -> None:
        """Commit `version` atomically. Fails if another load has already committed the same version number."""
        temp_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        self._storage.write_text(temp_path, json.dumps(asdict(version)))
        self._storage.rename(temp_path, self._path(version.number))

    def _load(self, path: str) -> Version:
        return Version(**json.loads(self._storage.read_text(path)))

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:012d}.json"
