"""Read and write a corpus as binary files of bit-packed token ids.

A corpus directory contains one `.bin` file per `doc_id` range and a Parquet `manifest` that lists them.
Token ids use the minimum bit width for the vocabulary. All numbers in a file are little-endian:

    blocks          `block_ids` token ids each, least significant bit first; blocks are byte-aligned
    block offsets   int64, the start of each block followed by the end of the last one
    documents       one `DOCUMENT_ENTRY_DTYPE` record per document
    footer          `FOOTER_FORMAT`

Each task attempt writes a uniquely named file, and only attempts that Spark commits are added to the
manifest. A lost executor can therefore leave an orphan file behind, but cannot corrupt the corpus.
"""

import struct
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wherewhen.llm.id_ranges import range_partition_by_id
from wherewhen.llm.storage import resolve_file_system
from wherewhen.llm.texts import (
    from_byte_buffer,
    select_id_and_text,
    map_texts,
    iter_text_slices,
)
from wherewhen.llm.tokens import ID_TYPE, Vocabulary
from wherewhen.runtime import collect_bounded, column_names
from wherewhen.sources.files import qualify_path

IDS_PER_BLOCK = 1 << 14

# Footer fields: bits per id, ids per block, token count, document count, and `MAGIC`.
FOOTER_FORMAT = "<IIqq8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
MAGIC = b"PACKEDID"

# `end` is the document's exclusive end offset within the file, in tokens.
DOCUMENT_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])

MANIFEST_SCHEMA = "part int, file string, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint"

# Approximate number of token ids that a read task unpacks at a time.
IDS_PER_READ = 1 << 20

# Random access sends the file list to every task. There is at most one file per shuffle partition.
MAX_FILES = 1_000_000


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    corpus_dir: str,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize all documents and write them to a new `corpus_dir` in ascending `doc_id` order.

    A null or empty text is encoded as just the end-of-text token. Null ids sort first. Rows with the same
    id are all written, ordered by a hash of their text. A long text may span multiple blocks. Other
    columns are not read, and empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    encode = vocabulary.share(spark)
    bit_width = vocabulary.id_bits()
    uri = qualify_path(spark, corpus_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"ids-{partition_id:06d}-{uuid.uuid4().hex}.bin"
        fs, path = resolve_file_system(uri)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as stream:
            writer = TokenFileWriter(stream, bit_width, block_ids)
            for batch in chain([first_batch], batches):
                for row_slice, texts in iter_text_slices(batch["text"]):
                    writer.add(batch["doc_id"][row_slice], *encode(texts))
            num_documents = writer.finish()
        entry = [
            pa.array([partition_id], pa.int32()),
            [file_name],
            first_batch["doc_id"][:1],
            batch["doc_id"][-1:],
        ]
        yield pa.record_batch(
            [*entry, [num_documents], [writer.tokens]], column_names(MANIFEST_SCHEMA)
        )

    map_texts(
        range_partition_by_id(select_id_and_text(docs)),
        write_partition,
        MANIFEST_SCHEMA,
    ).write.parquet(f"{corpus_dir}/manifest")


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return one row per file, with `start` as the file's token offset in the corpus."""
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{corpus_dir}/manifest")
    return manifest_df.withColumn(
        "start", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    )


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's `doc_id`, `start`, `n_tokens` and `ids`. `start` is its token offset in the corpus."""
    uri = qualify_path(spark, corpus_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_file_system(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as source:
                yield from _document_batches(TokenFile(source), entry["start"])

    files_df = read_manifest(spark, corpus_dir).select("file", "start")
    files_df = files_df.repartition(max(1, files_df.count()))
    return files_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_ranges(ranges_df: DataFrame, corpus_dir: str) -> DataFrame:
    """Add an `ids` column with `length` token ids from corpus offset `start`. Ranges may span documents and files.

    Only the required blocks are read, and there is no shuffle. Ranges are clipped to the corpus bounds.
    A null start, or a null or negative length, gives no ids. Duplicate rows are preserved, and empty input
    gives empty output. Other columns pass through, but an existing `ids` column is replaced.
    """
    spark = ranges_df.sparkSession
    files = sorted(
        collect_bounded(
            read_manifest(spark, corpus_dir).select("part", "file", "tokens"),
            MAX_FILES,
            "files",
        )
    )
    uri = qualify_path(spark, corpus_dir)
    file_names = [entry.file for entry in files]
    file_offsets = np.cumsum([0, *(entry.tokens for entry in files)]).tolist()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_file_system(uri)
        open_file = lru_cache(maxsize=2)(
            lambda file_index: TokenFile(
                fs.open_input_file(f"{path}/{file_names[file_index]}")
            )
        )

        def read_range(start: int, stop: int) -> Iterator[np.ndarray]:
            for file_index in range(
                bisect_right(file_offsets, start) - 1, bisect_left(file_offsets, stop)
            ):
                file_start, file_end = file_offsets[file_index : file_index + 2]
                yield open_file(file_index).ids(
                    max(start, file_start) - file_start,
                    min(stop, file_end) - file_start,
                )

        for batch in batches:
            starts = batch["start"].to_numpy()
            stops = batch["stop"].to_numpy()
            for start_row, end_row in _iter_read_ranges(np.cumsum(stops - starts)):
                ids = pa.array(
                    map(
                        b"".join,
                        map(
                            read_range,
                            starts[start_row:end_row],
                            stops[start_row:end_row],
                        ),
                    ),
                    pa.binary(),
                )
                yield pa.record_batch(
                    {"row": batch["row"][start_row:end_row], "ids": ids}
                )

    start_col, stop_col = (
        F.expr(f"bigint(least(greatest({offset_expr}, 0), {file_offsets[-1]}))")
        for offset_expr in ("start", "CAST(start AS decimal(20)) + length")
    )
    row_struct = F.struct("*").alias("row")
    clipped_df = ranges_df.drop("ids").select(
        row_struct,
        start_col.alias("start"),
        F.greatest(start_col, stop_col).alias("stop"),
    )
    schema = clipped_df.selectExpr("row", "binary(NULL) AS ids").schema
    return (
        clipped_df.sortWithinPartitions("start")
        .mapInArrow(read_partition, schema)
        .select("row.*", "ids")
    )


def pack_ids(ids: np.ndarray, bit_width: int) -> np.ndarray:
    """Pack the lowest `bit_width` bits of each id into a byte array."""
    id_bytes = ids.astype(ID_TYPE).view(np.uint8).reshape(-1, ID_TYPE.itemsize)
    return np.packbits(
        np.unpackbits(id_bytes, axis=1, count=bit_width, bitorder="little"),
        bitorder="little",
    )


def unpack_ids(packed: bytes, bit_width: int, start: int, stop: int) -> np.ndarray:
    """Unpack ids `start` to `stop` of a block. Each is extracted from the 64-bit word starting at its first byte."""
    words = np.ndarray(len(packed), "<i8", packed + bytes(8), strides=1)
    bit_offsets = np.arange(start * bit_width, stop * bit_width, bit_width)
    return (
        (words[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << bit_width) - 1)
    ).astype(ID_TYPE)


class TokenFileWriter:
    """Streams documents to a single file, buffering less than one block of token ids."""

    def __init__(self, stream: pa.NativeFile, bit_width: int, block_ids: int):
        self.stream = stream
        self.bits = bit_width
        self.block_ids = block_ids
        self.tokens = 0
        self.pending = np.empty(0, ID_TYPE)
        self.block_offsets = [0]
        self.entries = [np.empty(0, DOCUMENT_ENTRY_DTYPE)]

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents, given their concatenated token ids and the token count of each."""
        entries = np.empty(len(doc_ids), DOCUMENT_ENTRY_DTYPE)
        entries["doc_id"], entries["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
        entries["end"] = self.tokens + np.cumsum(lengths)
        self.entries.append(entries)
        self.tokens, self.pending = self.tokens + len(ids), np.concatenate(
            [self.pending, ids]
        )
        while len(self.pending) >= self.block_ids:
            self._write_block()

    def finish(self) -> int:
        """Flush the last block, write the indexes and footer, and return the document count."""
        if len(self.pending):
            self._write_block()
        entries = np.concatenate(self.entries)
        self.stream.write(
            np.array(self.block_offsets, "<i8").tobytes() + entries.tobytes()
        )
        self.stream.write(
            struct.pack(
                FOOTER_FORMAT,
                self.bits,
                self.block_ids,
                self.tokens,
                len(entries),
                MAGIC,
            )
        )
        return len(entries)

    def _write_block(self) -> None:
        packed, self.pending = (
            pack_ids(self.pending[: self.block_ids], self.bits),
            self.pending[self.block_ids :],
        )
        self.stream.write(packed)
        self.block_offsets.append(self.block_offsets[-1] + len(packed))


class TokenFile:
    """Random-access file reader for Spark tasks or training code: `TokenFile(pyarrow.memory_map(path)).ids(start, stop)`."""

    def __init__(self, source: pa.NativeFile):
        footer_start = source.size() - FOOTER_BYTES
        if footer_start < 0 or not (
            footer := source.read_at(FOOTER_BYTES, footer_start)
        ).endswith(MAGIC):
            raise ValueError("Not a complete file of packed token ids")
        self.source = source
        self.bits, self.block_ids, self.tokens, num_documents, _ = struct.unpack(
            FOOTER_FORMAT, footer
        )
        entries_start = footer_start - num_documents * DOCUMENT_ENTRY_DTYPE.itemsize
        self._entries = footer_start - entries_start, entries_start
        offsets_start = entries_start - 8 * (-(-self.tokens // self.block_ids) + 1)
        self.block_offsets = np.frombuffer(
            source.read_at(entries_start - offsets_start, offsets_start), "<i8"
        )

    @cached_property
    def documents(self) -> np.ndarray:
        """One `DOCUMENT_ENTRY_DTYPE` record per document. Reads by token offset never load these."""
        return np.frombuffer(self.source.read_at(*self._entries), DOCUMENT_ENTRY_DTYPE)

    @cached_property
    def document_bounds(self) -> np.ndarray:
        """The start offset of each document, followed by the end offset of the last one."""
        return np.concatenate([[0], self.documents["end"]])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the file's token ids from `start` to `stop`, reading only the required blocks."""
        if not 0 <= start <= stop <= self.tokens:
            raise IndexError(f"No ids {start} to {stop} in a file of {self.tokens}")
        chunks = [np.empty(0, ID_TYPE)]
        for block_index in range(start // self.block_ids, -(-stop // self.block_ids)):
            byte_start, byte_end = self.block_offsets[
                block_index : block_index + 2
            ].tolist()
            token_offset = block_index * self.block_ids
            local_range = max(start - token_offset, 0), min(
                stop - token_offset, self.block_ids
            )
            chunks.append(
                unpack_ids(
                    self.source.read_at(byte_end - byte_start, byte_start),
                    self.bits,
                    *local_range,
                )
            )
        return np.concatenate(chunks)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index in the file."""
        return self.ids(
            int(self.document_bounds[index]), int(self.document_bounds[index + 1])
        )


def _iter_read_ranges(positions: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split rows into half-open ranges whose ascending positions each span about `IDS_PER_READ` token ids."""
    return pairwise(
        [0, *np.flatnonzero(np.diff(positions // IDS_PER_READ)) + 1, len(positions)]
    )


def _document_batches(
    token_file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    for start_row, end_row in _iter_read_ranges(token_file.document_bounds[:-1]):
        entries = token_file.documents[start_row:end_row]
        offsets = token_file.document_bounds[start_row : end_row + 1]
        ids = token_file.ids(int(offsets[0]), int(offsets[-1]))
        yield pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": file_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": from_byte_buffer(
                    ids, (offsets - offsets[0]) * ID_TYPE.itemsize, pa.binary()
                ),
            }
        )
