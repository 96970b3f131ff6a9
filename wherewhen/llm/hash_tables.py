"""Lookup tables of any size that map 64-bit hashes to numbers, stored as sorted arrays in a shared folder.

Each table is sharded by hash. A task sorts each shard and writes all its hashes, followed by their values.
For lookups, tasks memory-map the files they need, or read them in full if the folder is remote.
Shard contents are never collected to the driver or shipped to tasks; only the file names are.
"""

import math
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import collection_literal
from wherewhen.llm.storage import resolve_file_system
from wherewhen.runtime import pin
from wherewhen.sources.files import qualify_path

SHARD_ENTRIES = 1 << 20

# Size limit of each task's LRU shard cache.
OPEN_BYTES = 1 << 28


class ShardStore:
    """A folder of shard files with an LRU cache. The cache is not pickled, so each task starts with an empty one."""

    def __init__(self, uri: str):
        self.uri, self._open = uri, {}

    def __reduce__(self) -> tuple:
        return ShardStore, (self.uri,)

    def write(self, hashes: np.ndarray, values: np.ndarray) -> str:
        """Write a shard and return its file name. The name is unique, so task retries never overwrite a file."""
        (fs, path), file_name, sort_order = (
            resolve_file_system(self.uri),
            f"{uuid.uuid4().hex}.bin",
            hashes.argsort(),
        )
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as stream:
            stream.write(hashes[sort_order].astype("<i8"))
            stream.write(values[sort_order].astype("<f8"))
        return file_name

    def read(self, file_name: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's sorted hashes and their values."""
        buffer = (
            self._open.pop(file_name)
            if file_name in self._open
            else self._load(file_name)
        )
        while (
            self._open
            and buffer.size + sum(cached.size for cached in self._open.values())
            > OPEN_BYTES
        ):
            del self._open[next(iter(self._open))]
        self._open[file_name] = buffer
        hashes, values = np.frombuffer(buffer, "<i8").reshape(2, -1)
        return hashes, values.view("<f8")

    def _load(self, file_name: str) -> pa.Buffer:
        fs, path = resolve_file_system(self.uri)
        open_file = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )
        with open_file(f"{path}/{file_name}") as source:
            return source.read_buffer()


@dataclass(frozen=True)
class HashTable:
    """A sharded lookup table with `size` entries. Each hash is stored in shard `hash % shards`."""

    shelf: ShardStore
    size: int
    shards: int
    files: dict[int, str]

    def __len__(self) -> int:
        return self.size

    def find(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up each signed hash in `keys`, returning `default` for those that are missing."""
        result = np.full(len(keys), default)
        shard_ids = keys % self.shards
        for shard_id, file_name in self.files.items():
            if len(rows := np.flatnonzero(shard_ids == shard_id)):
                hashes, values = self.shelf.read(file_name)
                positions = np.searchsorted(hashes, keys[rows]).clip(
                    max=len(hashes) - 1
                )
                result[rows] = np.where(
                    hashes[positions] == keys[rows], values[positions], default
                )
        return result


def write_hash_tables(
    entries: DataFrame, num_tables: int, folder: str
) -> list[HashTable]:
    """Write (table, hash, value) rows to `folder` as `num_tables` hash tables, numbered from 0."""
    entries, store = pin(entries), ShardStore(
        qualify_path(entries.sparkSession, folder)
    )
    sizes = dict.fromkeys(range(num_tables), 0) | dict(
        entries.groupBy("table").count().collect()
    )
    tables = [
        HashTable(store, size, max(1, math.ceil(size / SHARD_ENTRIES)), {})
        for size in sizes.values()
    ]

    def write_shard(shard: pa.Table) -> pa.Table:
        file_name = store.write(shard["hash"].to_numpy(), shard["value"].to_numpy())
        return shard.select(["table", "shard"])[:1].append_column("file", [[file_name]])

    num_shards = F.get(
        collection_literal([table.shards for table in tables], "array<bigint>"), "table"
    )
    by_shard = entries.withColumn("shard", F.pmod("hash", num_shards)).groupBy(
        "table", "shard"
    )
    for table_id, shard_id, file_name in by_shard.applyInArrow(
        write_shard, "table int, shard bigint, file string"
    ).collect():
        tables[table_id].files[shard_id] = file_name
    return tables
