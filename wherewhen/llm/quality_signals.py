"""Word, symbol and repetition counts used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from wherewhen.llm.texts import to_byte_buffer, factorize, apply_text_udf, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_shouted",
    "n_letterless",
)


def text_counts(text: Column) -> Column:
    """Return a struct of `COUNT_FIELDS` for the full text. Words are split on ASCII whitespace; a null text has none.

    `word_chars`: code points in words. `n_symbols`: characters in `SYMBOLS`. `n_lines`: non-blank lines,
    of which `n_dup_lines` duplicate an earlier line. `n_repeat_words`: words covered by a 5-gram that
    occurs more than once. `n_shouted`: uppercase words of two or more characters. `n_letterless`: words
    without a letter.
    """
    return apply_text_udf(
        _compute_counts, ", ".join(f"{name} bigint" for name in COUNT_FIELDS), text
    )


def _compute_counts(texts: pa.StringArray) -> pa.Array:
    text_indices, word_ids, vocab = split_words(texts)
    line_text_indices, distinct_line_text_indices = _line_text_indices(texts)
    data, offsets = to_byte_buffer(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))

    def count_per_text(
        indices: np.ndarray, vocab_weights: pa.Array | None = None
    ) -> np.ndarray:
        weights = None if vocab_weights is None else np.asarray(vocab_weights)[word_ids]
        return np.bincount(indices, weights, len(texts)).astype(np.int64)

    counts = (
        count_per_text(text_indices),
        count_per_text(text_indices, pc.utf8_length(vocab)),
        np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets)),
        count_per_text(line_text_indices) - count_per_text(distinct_line_text_indices),
        count_per_text(
            text_indices[_repeated_ngram_mask(text_indices, word_ids, len(vocab))]
        ),
        count_per_text(line_text_indices),
        count_per_text(
            text_indices,
            pc.and_(pc.utf8_is_upper(vocab), pc.greater(pc.utf8_length(vocab), 1)),
        ),
        count_per_text(
            text_indices, pc.invert(pc.match_substring_regex(vocab, r"\pL"))
        ),
    )
    return pa.StructArray.from_arrays(counts, COUNT_FIELDS)


def _line_text_indices(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index of each non-blank line, before and after deduplicating lines within each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    is_blank = np.asarray(
        pc.or_(pc.equal(lines.dictionary, ""), pc.ascii_is_space(lines.dictionary))
    )
    non_blank_mask = ~is_blank[lines.indices]
    text_indices = pc.list_parent_indices(line_lists).to_numpy()[non_blank_mask]
    line_ids = lines.indices.to_numpy()[non_blank_mask]
    return text_indices, factorize(text_indices * len(is_blank) + line_ids)[0] // len(
        is_blank
    )


def _repeated_ngram_mask(
    text_indices: np.ndarray, word_ids: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within its text.

    N-grams are extended one word at a time and pruned once unique in their text, so matching is exact
    and cannot be affected by hash collisions.
    """
    starts = np.flatnonzero(
        text_indices[: 1 - REPEAT_WINDOW] == text_indices[REPEAT_WINDOW - 1 :]
    )
    ngram_ids = text_indices[starts]
    for offset in range(REPEAT_WINDOW):
        _, ngram_ids = factorize(ngram_ids * vocab_size + word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask
