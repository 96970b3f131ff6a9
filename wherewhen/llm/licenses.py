"""Finding license statements with ordered signature rules, in SQL functions alone.

A text is cut into words once. Only the rules whose keyword is among them run their regular expression, so most
texts meet none. Every word is written behind its number before matching, which lets each match tell where it lies.
Where matches overlap, the higher priority wins; among equal priorities, a match suppresses those that it contains.
The whole scan is one projection, without any shuffle, and takes time in proportion to the text.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import collection_literal
from wherewhen.llm.license_rules import RULES, Rule
from wherewhen.llm.texts import sanitize_text

# ASCII letters and digits, and everything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# What stands before each word of a numbered text.
WORD_INDEX_PATTERN = r"(?: \d++\t)"

RULE_TYPE = "struct<rule int, label string, keywords array<string>, pattern string, priority int, confidence double>"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add `n_words`, `detections`, `licenses` and `score` to every row, replacing earlier columns of those names.

    `detections` lists all matches by position, each with the number of its `rule`, that rule's `label`, `priority`
    and `confidence`, its `start` and exclusive `end` in words, and whether it is `suppressed`. Of matches that tie in
    span and priority, the earlier rule wins. `licenses` are the sorted labels of those that stand, and `score` is their
    highest confidence. A null or empty text has no words, no labels and the score 0. Each row is judged by its whole
    `text` alone, however long, so repeated rows stay repeated and an empty table stays empty.
    """
    scanned = docs.withColumn("detections", license_matches(F.col("text"), rules))
    scanned = scanned.withColumns(
        {name: F.col("detections")[name] for name in ("n_words", "detections")}
    )
    standing = F.filter(
        "detections", lambda found: ~found["suppressed"] & found["label"].isNotNull()
    )
    score = F.coalesce(F.array_max(standing["confidence"]), F.lit(0.0))
    return scanned.withColumns(
        {"licenses": F.sort_array(F.array_distinct(standing["label"])), "score": score}
    )


def license_matches(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """A struct of the `n_words` and the `detections` of `scan_licenses`."""
    numbered_rules = [
        rule._asdict()
        | {
            "rule": number,
            "pattern": f"{WORD_INDEX_PATTERN}(?:{rule.pattern.replace(' ', WORD_INDEX_PATTERN)})(?!\\S)",
        }
        for number, rule in enumerate(rules)
    ]
    table = collection_literal(numbered_rules, f"array<{RULE_TYPE}>")
    keywords = collection_literal(
        sorted({keyword for rule in rules for keyword in rule.keywords}),
        "array<string>",
    )

    def detect(present: Column) -> Column:
        admitted = F.filter(
            table, lambda rule: F.arrays_overlap(rule["keywords"], present)
        )
        found = _let(
            _index_words(text),
            lambda words: F.transform(
                admitted, lambda rule: _find_rule_matches(words, rule)
            ),
        )
        return F.when(F.size(present) > 0, _let(found, _resolve_overlaps)).otherwise(
            F.array()
        )

    def scan(words: Column) -> Column:
        detections = _let(F.array_intersect(words, keywords), detect)
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            detections.alias("detections"),
        )

    # `lower` is faster than folding A to Z alone. It finds the same number of words, and misses no keyword.
    return _let(
        F.regexp_extract_all(F.lower(sanitize_text(text)), F.lit(WORD_PATTERN), 0), scan
    )


def _index_words(text: Column) -> Column:
    words = F.regexp_extract_all(
        F.translate(sanitize_text(text), ASCII_UPPERCASE, ASCII_UPPERCASE.lower()),
        F.lit(WORD_PATTERN),
        0,
    )
    return F.array_join(
        F.transform(
            words, lambda word, at: F.concat(F.lit(" "), at, F.lit("\t"), word)
        ),
        "",
    )


def _find_rule_matches(numbered: Column, rule: Column) -> Column:
    def number_before(word: Column) -> Column:
        return F.trim(F.substring_index(word, "\t", 1)).cast("bigint")

    def located(match: Column) -> Column:
        start = number_before(match)
        end = number_before(F.substring_index(match, " ", -1)) + 1
        facts = [
            rule[name].alias(name)
            for name in ("rule", "label", "priority", "confidence")
        ]
        return F.struct(start.alias("start"), end.alias("end"), *facts)

    return F.transform(F.regexp_extract_all(numbered, rule["pattern"], 0), located)


def _resolve_overlaps(by_rule: Column) -> Column:
    """All rules' matches in order, each with its flag `suppressed`.

    At most one match of each rule starts at a word. That bounds how far apart in this order two overlapping
    matches can stand, so each is compared with its neighbours only.
    """
    rules_hit = F.size(F.filter(by_rule, lambda own: F.size(own) > 0))

    def judge_all(found: Column, reach: Column) -> Column:
        def judge(one: Column, at: Column) -> Column:
            neighbours = F.slice(
                found, F.greatest(at - reach, F.lit(0)) + 1, 2 * reach + 1
            )
            return one.withField(
                "suppressed",
                F.exists(neighbours, lambda other: _suppresses(other, one)),
            )

        return F.transform(found, judge)

    def within_reach(found: Column) -> Column:
        longest = F.array_max(F.transform(found, lambda one: one["end"] - one["start"]))
        return _let(
            F.least(longest * rules_hit, F.size(found)).cast("int"),
            lambda reach: judge_all(found, reach),
        )

    return _let(F.sort_array(F.flatten(by_rule)), within_reach)


def _suppresses(other: Column, one: Column) -> Column:
    overlaps = (other["start"] < one["end"]) & (one["start"] < other["end"])
    contains = (other["start"] <= one["start"]) & (one["end"] <= other["end"])
    goes_first = (
        (other["start"] < one["start"])
        | (one["end"] < other["end"])
        | (other["rule"] < one["rule"])
    )
    lead = other["priority"] - one["priority"]
    return overlaps & ((lead > 0) | ((lead == 0) & contains & goes_first))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once. Pasted into a lambda, it would be computed for every element."""
    return F.transform(F.array(value), body)[0]
