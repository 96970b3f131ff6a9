"""Text normalisation for names that are spelled inconsistently in the source data."""

import re
import unicodedata
from functools import cache
from itertools import filterfalse

from pyspark.sql import Column
from pyspark.sql import functions as F

# Figure dash, en dash, em dash, minus sign, and the replacement character left by a mis-encoded dash.
DASHES = "\u2012\u2013\u2014\u2212\ufffd"

# Printable ASCII words separated by single spaces. Most values match, and matching is cheaper than replacing.
CLEAN_TEXT_PATTERN = r"^[!-~]++(?: [!-~]++)*+\z"

# A house number starts at a comma that directly follows one of these characters.
HOUSE_NUMBER_PATTERN = r"(?s)(?<=[A-Z0-9\-_ ]),.*"


def strip_accents(text: Column) -> Column:
    """Apply Unicode NFKD normalisation and remove combining marks.

    Spark SQL has no normalisation function, so this calls the ICU library that Spark bundles for collations.
    The call is skipped for ASCII text.
    """
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(True)
    )
    return F.when(
        F.octet_length(text) > F.length(text),
        F.regexp_replace(decomposed, r"\p{M}", ""),
    ).otherwise(text)


def fold_upper(text: Column) -> Column:
    """Uppercase, strip accents and expand ligatures, preserving spaces: `1\u00ba de Abr\u00e3o` becomes `1O DE ABRAO`."""
    return F.upper(strip_accents(text))


def ascii_capitals(text: Column) -> Column:
    """Fold text like `fold_upper`, then replace each run of characters outside A-Z with a single space.

    Unlike `fold_upper`, this does not use `java_method`, so it does not block predicate pushdown.
    """
    char_map = {
        char: replacement
        for char, replacement in _build_transliteration_map().items()
        if len(replacement) == 1
    }
    without_marks = F.regexp_replace(_transliterate_symbols(text), r"\p{M}", "")
    return F.regexp_replace(
        F.translate(without_marks, "".join(char_map), "".join(char_map.values())),
        "[^A-Z]+",
        " ",
    )


def strip_house_number(street: Column) -> Column:
    """Remove the house number and any text after it from a folded street name. `RUA C JR., 9` is left unchanged."""
    return F.regexp_replace(street, HOUSE_NUMBER_PATTERN, "")


def unify_dashes(text: Column) -> Column:
    """Replace dashes with hyphens, collapse whitespace to single spaces, and trim."""
    normalized = F.trim(
        F.regexp_replace(F.regexp_replace(text, f"[{DASHES}]", "-"), r"(?U)\s+", " ")
    )
    return F.when(text.rlike(CLEAN_TEXT_PATTERN), text).otherwise(normalized)


def _transliterate_symbols(text: Column) -> Column:
    """Transliterate symbols that map to several uppercase letters, such as the numero sign or a ligature, or to none.

    A lookup table is appended to the few strings that contain such a symbol. A regex lookahead finds each symbol's last
    occurrence, which is its table entry. A higher-order function over the characters would disable whole-stage codegen.
    """
    symbol_map = {
        char: replacement
        for char, replacement in _build_transliteration_map().items()
        if len(replacement) != 1
    }
    char_class = f"[{''.join(symbol_map)}]"
    lookup_suffix = "|" + "".join(
        char + replacement for char, replacement in symbol_map.items()
    )
    symbol_or_suffix = rf"(?s)({char_class})(?=.*\1([A-Z ]*))|\|[^|]*+\z"
    has_symbol = (F.octet_length(text) > F.length(text)) & text.rlike(
        rf"\P{{ASCII}}(?<={char_class})"
    )
    return F.when(
        has_symbol,
        F.regexp_replace(F.concat(text, F.lit(lookup_suffix)), symbol_or_suffix, "$2"),
    ).otherwise(text)


@cache
def _build_transliteration_map() -> dict[str, str]:
    """Map characters to their `ascii_capitals` replacements, omitting combining marks and those that become a space.

    No such character exists beyond Unicode plane 1.
    """

    def is_mark(char: str) -> bool:
        return unicodedata.category(char).startswith("M")

    def transliterate(char: str) -> str:
        return re.sub(
            "[^A-Z]+",
            " ",
            "".join(filterfalse(is_mark, unicodedata.normalize("NFKD", char))).upper(),
        )

    candidates = (
        char
        for char in map(chr, range(0x20000))
        if unicodedata.decomposition(char) or char.islower()
    )
    return {
        char: replacement
        for char in filterfalse(is_mark, candidates)
        if (replacement := transliterate(char)) != " "
    }
