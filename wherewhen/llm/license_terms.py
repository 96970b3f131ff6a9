"""Classify and filter documents by license terms, extract supporting evidence, and aggregate corpus totals.

The categories are coarse and conservative. They are meant to triage a corpus for review and are not legal advice.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import collection_literal
from wherewhen.llm.license_rules import RULES, Rule
from wherewhen.llm.licenses import WORD_PATTERN, license_matches
from wherewhen.llm.texts import select_id_and_text

# Ordered from least to most restrictive.
TERMS = ("unstated", "permissive", "copyleft", "restricted")

# License families (labels without the version). Unlisted labels, including custom ones, are treated as restricted.
PERMISSIVE_LICENSES = """0bsd afl apache beerware blueoak bsd bsl cc-by cc0 cdla-permissive cecill-b curl dl-de ecl edl efl
    etalab fsfap ftl hpnd icu ijg imagemagick isc libpng llvm-exception mit ms-pl mulanpsl ncsa nlod odc-by
    ogl-canada ogl-uk oldap openssl pddl php postgresql psf public-domain ruby tcl unicode unlicense upl
    us-government w3c wtfpl x11 zend zlib zpl""".split()
COPYLEFT_LICENSES = """agpl apsl artistic cc-by-sa cddl cdla-sharing cecill cecill-c cern-ohl classpath-exception cpal cpl
    epl eupl gcc-exception gfdl gpl ipa ipl lal lgpl lppl mpl ms-rl nasa npl odbl ofl ogl-game opl osl perl qpl
    rpl sissl sleepycat spl vim""".split()

# Special-cased because many open-source licenses start with an "All rights reserved" copyright line.
RIGHTS_RESERVED_LABEL = "rights-reserved"

# Matches a word and any separator characters that follow it.
WORD_AND_SEPARATOR_PATTERN = WORD_PATTERN + WORD_PATTERN.replace("[^", "[").replace(
    "]+", "]*"
)


def license_terms(
    text: Column, min_confidence: float = 0.0, rules: Sequence[Rule] = RULES
) -> Column:
    """Return the most restrictive of the `TERMS` detected anywhere in `text` with at least `min_confidence`.

    Null text is `unstated`. Dual-licensed text gets the stricter category. "All rights reserved" counts as
    `restricted` only when no license is detected.
    """

    def restrictiveness_key(detection: Column) -> Column:
        family = F.regexp_replace(detection["label"], r"-\d.*", "")
        rank = (
            F.when(family.isin(PERMISSIVE_LICENSES), 1)
            .when(family.isin(COPYLEFT_LICENSES), 2)
            .otherwise(3)
        )
        return F.struct(
            (detection["label"] != RIGHTS_RESERVED_LABEL).alias("names_license"),
            rank.alias("rank"),
        )

    valid_detections = _filter_valid_detections(
        license_matches(text, rules), min_confidence
    )
    strictest_rank = F.array_max(F.transform(valid_detections, restrictiveness_key))[
        "rank"
    ]
    return F.get(
        collection_literal(TERMS, "array<string>"), F.zeroifnull(strictest_rank)
    )


def keep_licensed(
    docs: DataFrame,
    allowed: Collection[str] = TERMS[:2],
    min_confidence: float = 0.0,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Filter to rows whose `license_terms` category is in `allowed`, preserving all columns and duplicate rows."""
    if unknown_terms := sorted(set(allowed) - set(TERMS)):
        raise ValueError(
            f"Unknown terms: {', '.join(unknown_terms)}; choose from {', '.join(TERMS)}"
        )
    return docs.filter(
        license_terms(F.col("text"), min_confidence, rules).isin(list(allowed))
    )


def license_evidence(
    docs: DataFrame, min_confidence: float = 0.0, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return one row per valid detection: `doc_id`, `label`, `confidence`, word offsets `start` and `end`, and `quote`.

    `quote` is the matched passage from the original text, up to the next word. Null or empty text produces no rows,
    and duplicate input rows produce duplicate output rows. Only `doc_id` and `text` are read.
    """
    detections = _filter_valid_detections(
        license_matches(F.col("text"), rules), min_confidence
    )
    words = F.when(
        F.size("found") > 0,
        F.regexp_extract_all("text", F.lit(WORD_AND_SEPARATOR_PATTERN), 0),
    )
    scanned_df = (
        select_id_and_text(docs)
        .withColumn("found", detections)
        .withColumn("words", words)
    )

    def add_quote(detection: Column) -> Column:
        passage = F.slice(
            "words",
            detection["start"].cast("int") + 1,
            (detection["end"] - detection["start"]).cast("int"),
        )
        return detection.withField(
            "quote", F.rtrim(F.array_join(passage, ""), F.lit(" \t\r\n"))
        )

    evidence_df = scanned_df.select("doc_id", F.inline(F.transform("found", add_quote)))
    return evidence_df.select("doc_id", "label", "confidence", "start", "end", "quote")


def license_inventory(
    docs: DataFrame, min_confidence: float = 0.0, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Aggregate `n_documents` and `n_words` by `source` and `label`. Only partial aggregates are shuffled.

    A document is counted once per distinct label, or under a null label if it has none (including null or empty text).
    Null sources form their own group, duplicate rows are each counted, and empty input produces no rows.
    """
    scanned_df = docs.select(
        "source", license_matches(F.col("text"), rules).alias("scan")
    )
    label = F.explode_outer(
        F.array_distinct(
            _filter_valid_detections(F.col("scan"), min_confidence)["label"]
        )
    )
    labeled_df = scanned_df.select("source", "scan.n_words", label.alias("label"))
    return labeled_df.groupBy("source", "label").agg(
        F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def _filter_valid_detections(scan_result: Column, min_confidence: float) -> Column:
    def is_valid(detection: Column) -> Column:
        return (
            ~detection["suppressed"]
            & detection["label"].isNotNull()
            & (detection["confidence"] >= min_confidence)
        )

    return F.filter(scan_result["detections"], is_valid)
