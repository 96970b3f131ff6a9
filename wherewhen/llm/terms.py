"""Sparse text features for the toxicity model: words, stems and character n-grams.

In scripts written without spaces, and in letter runs too long to be a word, each character is treated as a word
whose terms are the n-grams starting at it. This ensures that every character contributes to the features.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wherewhen.llm.ordinal import SparseRows
from wherewhen.llm.texts import (
    from_byte_buffer,
    to_byte_buffer,
    positions_within_runs,
    split_words,
)

# A word's terms are the word with a trailing period as an end marker, plus that string's prefixes of these lengths.
STEM_LENGTHS = (4, 5, 6, 7)
TERMS_PER_WORD = 1 + len(STEM_LENGTHS)

MAX_WORD_LENGTH = 40
UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)

# A feature is 1 + ln(count) per `PER_WORDS` words. Passage length is smoothed by adding `PRIOR_WORDS` and floored at
# `PER_WORDS`, so one word cannot dominate a very short passage. Beyond one window, length scales by its square root.
PER_WORDS, PRIOR_WORDS = 200, 100

# Sliding window size in words. Consecutive windows overlap by half.
WINDOW_WORDS = 300


class Words(NamedTuple):
    """Tokenized texts: word counts (`lengths`), each word's vocabulary index (`kind`), and `terms`.

    `terms` concatenates `TERMS_PER_WORD` arrays, each indexed by `kind`.
    """

    lengths: np.ndarray
    kind: np.ndarray
    terms: pa.StringArray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        text_ids, word_ids, words = split_words(_normalize_texts(texts))
        word_lengths = pc.utf8_length(words).to_numpy()
        is_run = (word_lengths > MAX_WORD_LENGTH) | np.asarray(
            pc.match_substring_regex(words, UNSPACED_SCRIPTS)
        )
        terminated = pc.binary_join_element_wise(words.filter(~is_run), ".", "")
        stems = [
            terminated,
            *(
                pc.utf8_slice_codeunits(terminated, 0, length)
                for length in STEM_LENGTHS
            ),
        ]
        terms = [
            part
            for pair in zip(stems, _character_ngrams(words.filter(is_run)))
            for part in pair
        ]
        if is_run.any():
            base_ids = np.where(
                is_run,
                len(terminated) + np.cumsum(word_lengths * is_run) - word_lengths,
                np.cumsum(~is_run) - 1,
            )
            counts = np.where(is_run, word_lengths, 1)[word_ids]
            text_ids = text_ids.repeat(counts)
            word_ids = base_ids[word_ids].repeat(counts) + positions_within_runs(counts)
        return cls(
            np.bincount(text_ids, minlength=len(texts)),
            word_ids,
            pa.concat_arrays(terms),
        )

    def find(self, terms: pa.StringArray) -> "Hits":
        """Return the word occurrences that match any of `terms`."""
        term_ids = (
            pc.index_in(self.terms, terms)
            .fill_null(-1)
            .to_numpy()
            .reshape(TERMS_PER_WORD, -1)
        )
        positions = np.flatnonzero((term_ids >= 0).any(axis=0)[self.kind])
        ends = np.cumsum(self.lengths)
        text_ids = np.searchsorted(ends, positions, "right")
        return Hits(
            self.lengths,
            text_ids,
            positions - (ends - self.lengths)[text_ids],
            term_ids[:, self.kind[positions]],
            len(terms),
        )


class Hits(NamedTuple):
    """Matched words: text index (`owner`), position in that text (`place`), and term indices (`terms`, -1 if unmatched)."""

    lengths: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    terms: np.ndarray
    columns: int

    def whole_features(self) -> SparseRows:
        """Return the features of each full text."""
        return self._valued(self.owner, self.lengths)

    def worst_features(self, weights: np.ndarray) -> SparseRows:
        """Return the features of each text's window with the highest weighted sum. A short text is used in full."""
        window_ids, text_ids = self._windows()
        # Normalize windows truncated by a text boundary as if they were full, to avoid overweighting their few words.
        features = self._valued(
            window_ids[:, None], np.minimum(self.lengths, WINDOW_WORDS)[text_ids]
        )
        ranked_windows = np.lexsort([-features.times(weights, len(text_ids)), text_ids])
        in_top_window = np.isin(
            features.row,
            ranked_windows[np.searchsorted(text_ids, np.arange(len(self.lengths)))],
        )
        return SparseRows(
            text_ids[features.row[in_top_window]],
            features.column[in_top_window],
            features.value[in_top_window],
        )

    def _windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the two window indices of each word and the text index of each window."""
        window_counts = self.lengths // (WINDOW_WORDS // 2) + 2
        first_window = (np.cumsum(window_counts) - window_counts)[
            self.owner
        ] + self.place // (WINDOW_WORDS // 2)
        return np.stack([first_window, first_window + 1]), np.arange(
            len(window_counts)
        ).repeat(window_counts)

    def _valued(
        self, passage_ids: np.ndarray, passage_lengths: np.ndarray
    ) -> SparseRows:
        flat_indices, counts = np.unique(
            (passage_ids * self.columns + self.terms)[..., self.terms >= 0],
            return_counts=True,
        )
        row, column = np.divmod(flat_indices, max(1, self.columns))
        effective_lengths = np.sqrt(
            (PRIOR_WORDS + passage_lengths)
            * (PRIOR_WORDS + np.minimum(passage_lengths, WINDOW_WORDS))
        )
        return SparseRows(
            row,
            column,
            (1 + np.log(counts)) * PER_WORDS / effective_lengths.clip(PER_WORDS)[row],
        )


def extract_all_features(texts: pa.StringArray) -> tuple[pa.StringArray, SparseRows]:
    """Return the distinct terms in the texts and the full-text features over those terms."""
    words = Words.of(texts)
    terms = words.terms.unique().drop_null()
    return terms, words.find(terms).whole_features()


def _character_ngrams(runs: pa.StringArray) -> list[pa.StringArray]:
    """Return the n-gram starting at each character for n from 1 to `TERMS_PER_WORD`, or null if it overruns its run."""
    (data, _), run_lengths = to_byte_buffer(runs), pc.utf8_length(runs).to_numpy()
    ngrams = [
        from_byte_buffer(
            data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)), pa.string()
        )
    ]
    remaining = run_lengths.repeat(run_lengths) - positions_within_runs(run_lengths)
    for offset in range(1, TERMS_PER_WORD):
        next_chars = ngrams[0].take(
            pa.array(np.arange(len(remaining)) + offset, mask=remaining <= offset)
        )
        ngrams.append(pc.binary_join_element_wise(ngrams[-1], next_chars, ""))
    return ngrams


def _normalize_texts(texts: pa.StringArray) -> pa.StringArray:
    """Lowercase the texts and replace non-alphanumeric ASCII and Western punctuation with spaces."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    byte_map = np.array(
        [code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)],
        np.uint8,
    )
    normalized = byte_map[data]
    # In UTF-8, U+0080 to U+00BF are two bytes starting with C2, and U+2000 to U+203F are three starting with E2 80.
    latin_punct = np.flatnonzero(data == 0xC2)
    general_punct = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    normalized[
        np.concatenate(
            [
                latin_punct,
                latin_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            ]
        )
    ] = 0x20
    return from_byte_buffer(normalized, offsets, pa.string())
