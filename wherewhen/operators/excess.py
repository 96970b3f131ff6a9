"""Find areas where a class is overrepresented relative to local report volume.

Heatmaps of raw counts highlight busy areas for every class. Comparing each class with all reports
in the same area makes an unusual class mix as visible in a low-volume district as in the city centre.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wherewhen.operators.density import count_cells
from wherewhen.operators.joins import join_lookup
from wherewhen.runtime import pin, checkpoint_and_count, require_columns

CELL_KEYS = ("cell_y", "cell_x")


def class_excess(
    points: DataFrame,
    step: float,
    frame_columns: Sequence[str] = ("period",),
    reach: int = 1,
) -> DataFrame:
    """Compare observed and expected counts for each non-empty (frame, class, cell). Null categories are excluded.

    A cell's neighbourhood is all cells within `reach` steps on both axes. `n_class` and `n_all` count its points
    for the class and for all classes. `expected` is `n_all` times the class's share of the whole frame, `lift` is
    `n_class / expected`, and `z` is the binomial z-score, which is null if the frame has only one class.
    Cells are aggregated before being replicated to their neighbours, so later steps do not scale with the point count.
    """
    require_columns(points, ["lat", "lon", "category", *frame_columns])
    keys = [*frame_columns, "category"]
    cells_df = pin(count_cells(points.filter("category IS NOT NULL"), step, keys))
    class_counts_df = cells_df.groupBy(keys).agg(F.expr("sum(n) AS n"))
    shares_df = class_counts_df.select(
        *keys,
        (F.col("n") / F.sum("n").over(Window.partitionBy(*frame_columns))).alias(
            "share"
        )
    )

    offset = F.explode(F.sequence(F.lit(-reach), F.lit(reach)))
    exploded_df = cells_df.withColumn("dy", offset).withColumn("dx", offset)
    neighbourhoods_df = exploded_df.groupBy(
        *keys, F.expr("cell_y + dy AS cell_y"), F.expr("cell_x + dx AS cell_x")
    ).agg(F.expr("sum(IF(dy = 0 AND dx = 0, n, 0)) AS n"), F.expr("sum(n) AS n_class"))
    non_empty_df = neighbourhoods_df.withColumn(
        "n_all", F.sum("n_class").over(Window.partitionBy(*frame_columns, *CELL_KEYS))
    ).filter("n > 0")
    joined_df = join_lookup(
        non_empty_df, checkpoint_and_count(shares_df), keys, F.struct(*CELL_KEYS)
    )
    return joined_df.selectExpr(
        *keys, *CELL_KEYS, "n", "n_class", "n_all", "share", "n_all * share AS expected"
    ).selectExpr(
        "* EXCEPT (share)",
        "n_class / expected AS lift",
        "try_divide(n_class - expected, sqrt(expected * (1 - share))) AS z",
    )
