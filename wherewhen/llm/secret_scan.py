"""Secret detection and redaction using three regex rules and a token-efficiency test for random strings of any format.

A BPE vocabulary averages three or more characters per token on words and names, but fewer than two
on a random key. Digests and identifiers can look just as random, so they are excluded first.
"""

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wherewhen.llm.texts import apply_text_udf


class SecretRule(NamedTuple):
    """A regex pattern, the capture group that holds the secret, and the minimum secret length."""

    pattern: str
    group: int
    shortest: int


RULES = {
    "assign": SecretRule(
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": SecretRule(r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": SecretRule(r"[0-9a-f]{16,}", 0, 16),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*RULES, RANDOM_KIND)

# High-entropy values that are not secrets: integrity hashes, UUIDs, ULIDs, and MD5, SHA-1 and SHA-2 hex digests.
PUBLIC_VALUE_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])(?:"
    r"sha(?:1|256|384|512)-[A-Za-z0-9+/]{27,86}"
    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|[0-7][0-9A-HJKMNP-TV-Z]{25}"
    r"|"
    + "|".join(f"[0-9A-Fa-f]{{{length}}}" for length in (32, 40, 56, 64, 96, 128))
    + r")(?![A-Za-z0-9])"
)

# Matches the words and numbers that make up an identifier or path. These are either longer than the
# parts that occur by chance in a random key, or are all delimited by separators.
IDENTIFIER_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
IDENTIFIER_PART_LENGTH = 4

# A tokenizer splits real words at most once per this many letters, and random letters about twice as often.
LETTERS_PER_TOKEN_SPLIT = 4

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Long candidates are encoded in chunks of this many characters because BPE merging takes quadratic time.
ENCODE_CHUNK_CHARS = 512

SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


class Span(NamedTuple):
    """The location of a secret as zero-based code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Scans text for secrets using the tiktoken rank file at `vocabulary`.

    A random string has at least `shortest` characters and a ratio below `characters_per_token`. The span of
    an assignment covers only its value, the part to mask. With `whole_matches` it starts at the key name.
    """

    vocabulary: str
    shortest: int = 20
    characters_per_token: float = 1.9
    whole_matches: bool = False

    def share(
        self, spark: SparkSession
    ) -> Callable[[pa.StringArray], list[list[Span]]]:
        """Return a function that lists each text's secrets. Ranks are broadcast, so executors do not need the file."""
        rank_entries = map(bytes.split, Path(self.vocabulary).read_bytes().splitlines())
        broadcast = spark.sparkContext.broadcast(
            {
                "ranks": {
                    base64.b64decode(token): int(rank) for token, rank in rank_entries
                }
            }
        )
        prefilter_pattern = "|".join(
            [self._candidate(), *(rule.pattern for rule in RULES.values())]
        )

        def scan(texts: pa.StringArray) -> list[list[Span]]:
            if "encoding" not in broadcast.value:
                broadcast.value["encoding"] = tiktoken.Encoding(
                    "scanner",
                    pat_str=SPLIT_PATTERN,
                    mergeable_ranks=broadcast.value["ranks"],
                    special_tokens={},
                )
            match_flags = pc.match_substring_regex(texts, prefilter_pattern).to_pylist()
            encoding = broadcast.value["encoding"]
            return [
                self._spans(text.as_py(), encoding) if has_match else []
                for text, has_match in zip(texts, match_flags)
            ]

        return scan

    def _candidate(self) -> str:
        return f"[A-Za-z0-9+/_-]{{{self.shortest},}}={{0,2}}"

    def _spans(self, text: str, encoding: tiktoken.Encoding) -> list[Span]:
        spans = [
            Span(kind, *match.span(0 if self.whole_matches else rule.group))
            for kind, rule in RULES.items()
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match[rule.group]) >= rule.shortest
        ]
        covered = np.zeros(len(text), bool)
        for span in spans:
            covered[span.start : span.end] = True
        spans += [
            span
            for span in self._random_strings(text, encoding)
            if not covered[span.start : span.end].all()
        ]
        return sorted(spans, key=lambda span: span.start)

    def _random_strings(self, text: str, encoding: tiktoken.Encoding) -> Iterator[Span]:
        """Yield the spans of random-looking strings.

        A random candidate is reported in full because keys may contain separators. Other candidates are
        retested segment by segment, because the words in a path or prefix can hide a key.
        """
        segment_pattern = re.compile(f"[A-Za-z0-9+]{{{self.shortest},}}={{0,2}}")
        for run in re.finditer(self._candidate(), text):
            remainder = PUBLIC_VALUE_PATTERN.sub(
                lambda match: " " * len(match[0]), run[0]
            )
            for candidate in re.finditer(self._candidate(), remainder):
                if self._is_random(candidate[0], encoding):
                    matches = [candidate]
                else:
                    segments = segment_pattern.finditer(remainder, *candidate.span())
                    matches = [
                        segment
                        for segment in segments
                        if self._is_random(segment[0], encoding)
                    ]
                yield from (
                    Span(
                        RANDOM_KIND,
                        run.start() + match.start(),
                        run.start() + match.end(),
                    )
                    for match in matches
                )

    def _is_random(self, value: str, encoding: tiktoken.Encoding) -> bool:
        has_low_efficiency = len(value) < self.characters_per_token * _count_tokens(
            value, encoding
        )
        return has_low_efficiency and not _is_identifier(value, encoding)


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add a `secrets` column of spans, ordered by start and then by `SECRET_KINDS`. Requires no shuffle.

    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. A random string
    is reported unless the regex rules already cover it. Null and empty texts have no secrets, and long texts
    are scanned in full. Rows are scanned independently, so duplicates are preserved and empty input gives
    empty output. Other columns pass through, but an existing `secrets` column is replaced.
    """
    scan = scanner.share(docs.sparkSession)
    return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    secrets_col = apply_text_udf(
        lambda texts: pa.array(scan(texts), pa.list_(SPAN_TYPE)),
        return_type,
        F.col("text"),
    )
    return docs.withColumn("secrets", secrets_col)


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace every secret with `mask`, keeping all rows and columns. Overlapping secrets share one mask.

    Null texts and texts without secrets are unchanged. `n_chars`, if present, is updated for redacted texts.
    """
    scan = scanner.share(docs.sparkSession)

    def mask_spans(text: str, spans: list[Span]) -> str:
        segments, position = [], 0
        for span in spans:
            if span.start >= position:
                segments.append(text[position : span.start])
            position = max(position, span.end)
        return mask.join([*segments, text[position:]])

    def redact(texts: pa.StringArray) -> pa.Array:
        scan_results = zip(texts, scan(texts))
        return pa.array(
            [
                mask_spans(text.as_py(), spans) if spans else None
                for text, spans in scan_results
            ],
            pa.string(),
        )

    redacted_col = apply_text_udf(redact, "string", F.col("text"))
    updates = {"text": redacted_col, "n_chars": F.length(redacted_col)}
    return docs.withColumns(
        {
            name: F.coalesce(new_col, name)
            for name, new_col in updates.items()
            if name in docs.columns
        }
    )


def _is_identifier(value: str, encoding: tiktoken.Encoding) -> bool:
    """Check for an identifier or path. Single-case keys also have long parts, so the parts must tokenize like words too."""
    parts = IDENTIFIER_PART_PATTERN.findall(value)
    if sum(map(len, parts)) < IDENTIFIER_PART_LENGTH * len(
        parts
    ) and parts != re.findall("[A-Za-z0-9]+", value):
        return False
    words = [part.lower() for part in parts if part.isalpha()]
    num_splits = sum(
        min(_count_tokens(word, encoding), _count_tokens(f" {word}", encoding)) - 1
        for word in words
    )
    return sum(map(len, words)) >= LETTERS_PER_TOKEN_SPLIT * num_splits


def _count_tokens(value: str, encoding: tiktoken.Encoding) -> int:
    return sum(
        len(encoding.encode_ordinary(value[i : i + ENCODE_CHUNK_CHARS]))
        for i in range(0, len(value), ENCODE_CHUNK_CHARS)
    )
