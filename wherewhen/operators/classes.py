"""Filter, group and encode incident classes. Ties in row count are broken by name, in code-point order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import collection_literal
from wherewhen.functions.ranking import category_to_label
from wherewhen.operators.joins import join_with_key_counts
from wherewhen.operators.ordering import POSITION, number_rows
from wherewhen.runtime import collect_bounded, checkpoint_and_count, require_columns
from wherewhen.settings import FEATURES

# Maximum number of classes to collect to the driver and inline in query plans.
MAX_CLASSES = 2_000

INDICATOR_PREFIX = "nat_"
OTHER_CLASS = "OUTROS_AGRUPADOS"


def count_by_class(df: DataFrame, weight: str = "1") -> DataFrame:
    """Return (category, n) for each non-null category. For pre-aggregated input, `weight` names the count column."""
    return (
        df.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(F.expr(f"sum({weight}) AS n"))
    )


def class_sizes(df: DataFrame, weight: str = "1", min_rows: int = 1) -> dict[str, int]:
    """Return the row count of each class with at least `min_rows` rows, in code-point order (also the label order)."""
    require_columns(df, ["category"])
    return dict(
        sorted(
            collect_bounded(
                count_by_class(df, weight).filter(f"n >= {min_rows}"),
                MAX_CLASSES,
                "classes",
            )
        )
    )


def is_one_of(values: Sequence[str], column: str = "category") -> Column:
    """Check whether a string column, `category` by default, is in `values`."""
    return F.array_contains(collection_literal(values, "array<string>"), F.col(column))


def rank_top_classes(counts_df: DataFrame, top: int) -> DataFrame:
    """Return the `top` rows by `n` with a 1-based `class_rank`. The input must have one row per category."""
    value_columns = [name for name in counts_df.columns if name != "category"]
    top_df = counts_df.orderBy(F.desc("n"), "category").limit(top)
    collected_df = top_df.selectExpr(
        f"sort_array(collect_list(struct(-n, category, {', '.join(value_columns)}))) AS leaders"
    )
    return collected_df.selectExpr("posexplode(leaders)").selectExpr(
        "col.category",
        "pos + 1 AS class_rank",
        *[f"col.{name}" for name in value_columns],
    )


def top_classes(df: DataFrame, top: int, weight: str = "1") -> DataFrame:
    """Return (category, class_rank, n) for the `top` most frequent classes."""
    return rank_top_classes(count_by_class(df, weight), top)


def keep_top_classes(df: DataFrame, top: int, weight: str = "1") -> DataFrame:
    """Filter to the `top` most frequent classes and add `class_rank`."""
    return df.join(F.broadcast(top_classes(df, top, weight).drop("n")), "category")


def drop_rare_classes(df: DataFrame, min_rows: int, weight: str = "1") -> DataFrame:
    """Drop rows whose category is null or has fewer than `min_rows` rows."""
    if min_rows <= 1:
        return df.filter("category IS NOT NULL")
    frequent_df = count_by_class(df, weight).filter(f"n >= {min_rows}").drop("n")
    class_names = [row.category for row in frequent_df.limit(MAX_CLASSES + 1).collect()]
    if len(class_names) <= MAX_CLASSES:
        return df.filter(is_one_of(class_names))
    return df.join(
        checkpoint_and_count(frequent_df).lookup(), "category", "left_semi"
    ).select(*df.columns)


def group_infrequent_classes(
    df: DataFrame, top: int, other_label: str, column: str = "category"
) -> tuple[Column, list[str]]:
    """Return an expression mapping all but the `top` most frequent values to `other_label`, and its vocabulary."""
    # Collect one extra group to detect whether any rows map to `other_label`.
    counts_df = (
        df.groupBy(column).count().orderBy(F.isnull(column), F.desc("count"), column)
    )
    candidates = [row[column] for row in counts_df.limit(top + 1).collect()]
    top_values = [name for name in candidates[:top] if name is not None]
    vocabulary = (
        {*top_values, other_label} if len(candidates) > len(top_values) else top_values
    )
    return F.when(is_one_of(top_values, column), F.col(column)).otherwise(
        other_label
    ), sorted(vocabulary)


def one_hot(
    df: DataFrame,
    top: int | None = None,
    other_label: str = OTHER_CLASS,
    column: str = "category",
) -> tuple[DataFrame, list[str]]:
    """One-hot encode a string column as a boolean array. Return the DataFrame and the vocabulary in array order.

    Adds `lumped`, `column_name`, `position` and `flags`. If `top` is None, infrequent values are not
    grouped and nulls are encoded as all false.
    """
    require_columns(df, [column])
    if top is None:
        value, vocabulary = F.col(column), list(
            class_sizes(df.select(F.col(column).alias("category")))
        )
    else:
        value, vocabulary = group_infrequent_classes(df, top, other_label, column)
    flags_sql = ", ".join(
        f"position <=> {position}" for position in range(len(vocabulary))
    )
    encoded_df = df.withColumn("lumped", value).withColumns(
        {
            "column_name": F.concat(F.lit(INDICATOR_PREFIX), "lumped"),
            "position": category_to_label(F.col("lumped"), vocabulary),
        }
    )
    return (
        encoded_df.withColumn(
            "flags", F.expr(f"CAST(array({flags_sql}) AS array<boolean>)")
        ),
        vocabulary,
    )


def one_hot_wide(
    df: DataFrame,
    top: int | None = None,
    other_label: str = OTHER_CLASS,
    column: str = "category",
) -> DataFrame:
    """Add one boolean `nat_<class>` column per vocabulary entry."""
    encoded_df, vocabulary = one_hot(df, top, other_label, column)
    indicators = [
        F.get("flags", position).alias(INDICATOR_PREFIX + name)
        for position, name in enumerate(vocabulary)
    ]
    return encoded_df.select(*df.columns, *indicators)


def index_labels(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[DataFrame, DataFrame]:
    """Add `label` and unscaled `features` columns. Return the DataFrame and a (label, category) lookup table."""
    require_columns(df, [*features, "category"])
    classes = number_rows(count_by_class(df), "category")
    classes = classes.with_rows(
        classes.rows.selectExpr(f"int({POSITION}) AS label", "category", "n AS _uses")
    )
    features_df = df.drop("label").withColumn("features", F.array(*features))
    labelled_df = join_with_key_counts(
        features_df, classes, ["category"], "_uses", F.col("features"), "left"
    )
    return labelled_df.drop("_uses"), classes.rows.drop("_uses")
