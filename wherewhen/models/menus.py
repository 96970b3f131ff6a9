"""Class rankings and phone menus for scored requests.

A menu only orders its options. It never dispatches responders, and always ends with a human attendant.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.ranking import menu_text, ranked_classes, spoken_label
from wherewhen.models.frequency import FrequencyModels, with_groups
from wherewhen.settings import MENU_OPENING, SPOKEN_LABELS

DEFAULT_TOP_K = 3
MENU_CLASSES = 2


def rank_classes(
    scored_df: DataFrame, classes: Sequence[str], top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Explode each scored row into its `top_k` classes, with their `rank`, `category` and `probability`."""
    passthrough_cols = [
        name for name in scored_df.columns if name not in ("probability", "prediction")
    ]
    choices = F.posexplode(ranked_classes(F.col("probability"), classes, top_k)).alias(
        "_place", "_choice"
    )
    ranked_df = scored_df.select(*passthrough_cols, choices)
    return ranked_df.selectExpr(
        *passthrough_cols,
        "_place + 1 AS rank",
        "_choice.category",
        "_choice.probability"
    )


def build_menus(
    scored_df: DataFrame,
    classes: Sequence[str],
    top_k: int = MENU_CLASSES,
    opening: Sequence[str] = MENU_OPENING,
) -> DataFrame:
    """Add a `menu` offering the `top_k` most probable classes, along with `first_class` and `second_class`."""
    ranked_df = scored_df.withColumn(
        "_offered",
        ranked_classes(F.col("probability"), classes, top_k).getField("category"),
    )
    menu_cols = {
        "first_class": F.get("_offered", 0),
        "second_class": F.get("_offered", 1),
        "menu": menu_text(F.col("_offered"), opening),
    }
    return ranked_df.withColumns(menu_cols).drop("_offered")


def frequency_menus(requests_df: DataFrame, models: FrequencyModels) -> DataFrame:
    """Add `top_classes`, `top_probabilities` and the menu, using class frequencies by grid cell and period."""
    scored_df = models.score(with_groups(requests_df), ["place_time"])
    ranked_df = scored_df.withColumn(
        "_top", ranked_classes(F.col("probability"), models.classes, DEFAULT_TOP_K)
    )
    top_k_df = ranked_df.selectExpr(
        "*", "_top.category AS top_classes", "_top.probability AS top_probabilities"
    )
    return build_menus(top_k_df.drop("_top"), models.classes)


def spoken_labels(df: DataFrame) -> DataFrame:
    """Return each distinct category with its spoken menu label, and whether it is listed in `SPOKEN_LABELS`."""
    category = F.col("category")
    return (
        df.select("category")
        .dropna()
        .distinct()
        .withColumns(
            {
                "spoken": spoken_label(category),
                "is_listed": category.isin(*SPOKEN_LABELS),
            }
        )
    )
