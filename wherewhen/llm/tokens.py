"""Encode full texts as token ids using a tokenizer from the `tokenizers` library."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wherewhen.llm.texts import from_byte_buffer, to_byte_buffer

# DataFrames store a text's token ids as one binary value of this dtype. Decode with `np.frombuffer(ids, ID_TYPE)`.
ID_TYPE = np.dtype("<u4")

# Each worker keeps a direct-mapped word cache of 2 ** SLOT_BITS slots (about 35 MB). Collisions evict the old entry.
# A slot stores a word shorter than `SLOT_BYTES` bytes, its length, and up to `SLOT_IDS` token ids.
SLOT_BITS, SLOT_BYTES, SLOT_IDS = 20, 16, 8
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of texts per tokenizer call, small enough for the results to stay in the CPU cache.
TOKENIZER_BATCH_SIZE = 1_000

# If splitting this text into words changes its encoding, the encoder falls back to tokenizing full texts.
PROBE_TEXT = "It's  one of the tests,\n\n  in the\tUSA: 12 345 e\u0301 ΟΔΟΣ x\u00a0 y\r\n(end).\nThe end. "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON file path and end-of-document token id. The file is only required on the driver."""

    path: str
    end_id: int

    def id_bits(self) -> int:
        """Return the minimum number of bits needed to represent any token id."""
        return max(
            1, self.end_id, *Tokenizer.from_file(self.path).get_vocab().values()
        ).bit_length()

    def share(
        self, spark: SparkSession
    ) -> Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]:
        """Wrap `WordEncoder.encode` for executors. The encoder is cached on a broadcast and reused across tasks."""
        state = spark.sparkContext.broadcast(
            {"definition": Path(self.path).read_text("utf-8")}
        )
        end_id = self.end_id

        def encode(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
            if "encoder" not in state.value:
                state.value["encoder"] = WordEncoder(state.value["definition"], end_id)
            return state.value["encoder"].encode(texts)

        return encode


class WordEncoder:
    """Tokenizer wrapper with a per-word cache that produces the same ids as tokenizing full texts.

    BPE never merges a word with the whitespace or punctuation that follows it, so texts can be split there safely.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.end_id = end_id
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = np.zeros((1 << SLOT_BITS, SLOT_BYTES // 8), np.uint64)
        self.ids = np.zeros(
            (1 << SLOT_BITS, SLOT_IDS),
            np.min_scalar_type(max(self.tokenizer.get_vocab().values())),
        )
        self.id_counts = np.zeros(1 << SLOT_BITS, np.uint8)
        probe = pa.array([PROBE_TEXT])
        text_ids, *word_ids = self._tokenize(
            pa.concat_arrays([probe, _pretokenize(probe)[0]])
        ).to_pylist()
        self.may_cut = text_ids == b"".join(word_ids)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the token count per text."""
        words, first_word_idx = (
            _pretokenize(texts) if self.may_cut else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = words.dictionary_encode()
        data, word_offsets = to_byte_buffer(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        offsets = word_offsets[first_word_idx] // ID_TYPE.itemsize
        return (
            np.insert(data.view(ID_TYPE), offsets[1:], self.end_id),
            np.diff(offsets) + 1,
        )

    def _recall(self, words: pa.StringArray) -> pa.BinaryArray:
        """Look up each word's token ids in the cache. Misses are tokenized, and cached if they fit in a slot."""
        keys, lengths = _padded_rows(*to_byte_buffer(words), SLOT_BYTES)
        keys[:, -1] = np.minimum(lengths, SLOT_BYTES) + 1
        keys = keys.view(np.uint64)
        hashes = np.zeros(len(words), np.uint64)
        for key_part in keys.T:
            hashes = (hashes ^ (hashes >> 32) ^ key_part) * HASH_MULTIPLIER
        slots = (hashes >> 32).astype(np.int64) % len(self.words)
        is_hit = (self.words[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        counts = self.id_counts[slots[hits]].astype(np.int64)
        hit_ids = self.ids[slots[hits]][np.arange(SLOT_IDS) < counts[:, None]].astype(
            ID_TYPE
        )
        hit_ids = from_byte_buffer(
            hit_ids, np.append(0, np.cumsum(counts)) * ID_TYPE.itemsize, pa.binary()
        )
        miss_ids = self._tokenize(words.take(misses))

        data, offsets = to_byte_buffer(miss_ids)
        ids, counts = _padded_rows(
            data.view(ID_TYPE), offsets // ID_TYPE.itemsize, SLOT_IDS
        )
        cacheable = np.flatnonzero(
            (counts <= SLOT_IDS) & (lengths[misses] < SLOT_BYTES)
        )
        dest, first_idx = np.unique(slots[misses[cacheable]], return_index=True)
        src = cacheable[first_idx]
        self.words[dest], self.ids[dest], self.id_counts[dest] = (
            keys[misses[src]],
            ids[src],
            counts[src],
        )
        return pa.concat_arrays([hit_ids, miss_ids]).take(
            np.argsort(np.append(hits, misses), kind="stable")
        )

    def _tokenize(self, texts: pa.StringArray) -> pa.BinaryArray:
        chunks = [pa.array([], pa.list_(pa.uint32()))]
        for start in range(0, len(texts), TOKENIZER_BATCH_SIZE):
            batch = (
                texts[start : start + TOKENIZER_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        ids = pa.concat_arrays(chunks)
        return from_byte_buffer(
            ids.values.to_numpy(),
            ids.offsets.to_numpy() * ID_TYPE.itemsize,
            pa.binary(),
        )


def _padded_rows(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Truncate or zero-pad each segment of `values` to `width`, and return the rows with their original lengths."""
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    lengths = np.diff(offsets)
    return (
        rows * np.tri(width + 1, width, -1, values.dtype)[np.minimum(lengths, width)],
        lengths,
    )


def _pretokenize(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into words, and return the words with the index of each text's first word.

    Splits before a space or newline that follows a visible character, and before a comma or period that follows a-z.
    """
    data, offsets = to_byte_buffer(texts)
    before = data[:-1]
    after = data[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        ((after == ord(",")) | (after == ord(".")))
        & (before >= ord("a"))
        & (before <= ord("z"))
    )
    spaces = (
        np.flatnonzero(
            ((after == ord(" ")) | (after == ord("\n"))) & (before > ord(" "))
        )
        + 1
    )
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    two_back = data.take(spaces - 2, mode="clip")
    three_back = data.take(spaces - 3, mode="clip")
    is_split[
        spaces[(two_back != 0xC2) & ((three_back < 0xE1) | (three_back > 0xE3))]
    ] = True
    is_split[offsets] = True
    word_offsets = np.flatnonzero(is_split)
    return from_byte_buffer(data, word_offsets, pa.string()), np.searchsorted(
        word_offsets, offsets
    )
