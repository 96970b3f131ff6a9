"""Rank classes by probability and render the ranking as a voice menu.

Probabilities are arrays with one entry per class. Predictions break ties by the lowest class index,
while rankings put the highest class index first.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wherewhen.functions.basics import collection_literal, lookup_value
from wherewhen.settings import ATTENDANT_OPTION, MENU_OPENING, SPOKEN_LABELS


def category_to_label(category: Column, classes: Sequence[str]) -> Column:
    """Return the zero-based index of a category in `classes`, or null if it is not listed."""
    position = F.array_position(collection_literal(classes, "array<string>"), category)
    return F.when(position > 0, position.cast("int") - 1)


def label_to_category(label: Column, classes: Sequence[str]) -> Column:
    """Return the category for a label index."""
    return F.get(collection_literal(classes, "array<string>"), label)


def likeliest_class(probability: Column, classes: Sequence[str]) -> Column:
    """Return the class with the highest probability."""
    return label_to_category(
        F.array_position(probability, F.array_max(probability)).cast("int") - 1, classes
    )


def ranked_classes(probability: Column, classes: Sequence[str], top_k: int) -> Column:
    """Return the `top_k` most probable classes as (probability, label, category) structs."""
    candidates = F.arrays_zip(
        probability.alias("probability"),
        collection_literal(list(range(len(classes))), "array<int>").alias("label"),
        collection_literal(classes, "array<string>").alias("category"),
    )
    return F.slice(F.sort_array(candidates, asc=False), 1, top_k)


def spoken_label(category: Column) -> Column:
    """Return the menu label for a class from `SPOKEN_LABELS`, falling back to its name in sentence case."""
    sentence_case = F.concat(
        F.upper(F.left(category, F.lit(1))), F.lower(F.substr(category, F.lit(2)))
    )
    return F.coalesce(lookup_value(category, SPOKEN_LABELS), sentence_case)


def menu_text(offered: Column, opening: Sequence[str] = MENU_OPENING) -> Column:
    """Build the menu text from an array of classes. A human attendant is always the last option."""
    options = F.array_append(F.transform(offered, spoken_label), ATTENDANT_OPTION)
    numbered = F.transform(
        options,
        lambda option, i: F.concat(
            (i + 1).cast("string"), F.lit(". "), option, F.lit(".")
        ),
    )
    return F.concat_ws(" ", collection_literal(opening, "array<string>"), numbered)
