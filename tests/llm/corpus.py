"""Small synthetic corpora for tests."""

from random import Random

from pyspark.sql import functions as F

from wherewhen.runtime import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = """block bucket calibrates copies count digest draw fingerprint first grade identity ids kept key length n
    offset origin owner piece rank row salt score secrets sequence_id severity shard size slot start stratum target
    toxic verdict weight""".split()

SYLLABLES = {
    "aa": ["ta", "ko", "mi", "nu", "sa", "re", "ha", "yo"],
    "bb": ["sch", "ung", "ber", "ein", "lich", "ö", "tz", "ge"],
    "cc": ["пра", "во", "ст", "ни", "ка", "ло", "ем", "ду"],
}


def generate_text(seed, num_words, lang="aa"):
    """Generate sentences of random synthetic words."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def create_docs_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text), (doc_id, text, lang) or (doc_id, text, lang, source) rows."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_local_dataframe(spark, full_rows, SCHEMA).coalesce(3)


def with_conflicting_columns(docs):
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "12 345 ###",
    "É é é İ ΟΔΟΣ \U0001f600 漢字 x  y z　 \x1c \x00 end\x85 ",
    "it's  <|endoftext|> we'll\r\n\r\n  go \n",
    "same line\nsame line\n\n\nsame line \nsame line",
    "ha " * 3_000,
    "x" * 20_000,
    generate_text("long", 250_000),
]

# One row per edge-case text, followed by duplicate rows, duplicate IDs and nulls in each column.
EDGE_CASE_ROWS = [
    *[(7 * i - 20, text, "aa", "odd") for i, text in enumerate(EDGE_CASE_TEXTS)],
    *[(2**62, generate_text("twice", 60), "aa", "web")] * 2,
    (100, generate_text("first", 40, "bb"), "bb", "web"),
    (100, generate_text("second", 40, "bb"), "bb", "Web"),
    (101, generate_text("first", 40, "bb"), None, None),
    (None, generate_text("nameless", 50, "cc"), "cc", "é"),
    (None, None, None, None),
]


def normalize_rows(rows):
    return sorted(map(repr, map(tuple, rows)))
