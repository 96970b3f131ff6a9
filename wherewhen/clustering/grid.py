"""A spatial grid with cells small enough that all points in a cell are within `eps` of each other.

DataFrames carry their radius in the `eps` column, so several radii can share each join. Neighbour
candidates are found by equi-joins on blocks of cells, then filtered by exact distance.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import sql_double
from wherewhen.operators.joins import join_with_key_counts
from wherewhen.runtime import Counted, checkpoint_and_count


class Extent(NamedTuple):
    """Prefixes of the feature columns that hold the lower and upper corners of a bounding box."""

    low: str
    high: str

    def inside(self, struct_col: str) -> "Extent":
        """Return the same extent with its corners read from the fields of `struct_col`."""
        return Extent(f"{struct_col}.{self.low}", f"{struct_col}.{self.high}")


POINT = Extent("", "")
BOX = Extent("low_", "high_")


class CellGrid:
    """Grid geometry and range joins over the `features` columns."""

    def __init__(self, features: Sequence[str]):
        self.features = features
        self._side = f"(eps * {sql_double((1 - 1e-9) / math.sqrt(len(features)))})"
        # A block is about twice `eps` wide, so a point's neighbourhood overlaps two blocks along each axis.
        self._cells_per_block = math.ceil(2 * math.sqrt(len(features)))

    def cell(self, zoom: int = 1) -> str:
        """Return a SQL expression for a point's cell on a grid that is `zoom` times finer."""
        return f"array({', '.join(f'floor({name} / {self._side} * {sql_double(zoom)})' for name in self.features)})"

    def with_cell(self, points: DataFrame) -> DataFrame:
        """Add each point's `cell`."""
        return points.withColumn("cell", F.expr(self.cell()))

    def boxes(self, points: DataFrame, *keys: str) -> DataFrame:
        """Aggregate points by `keys` into a `size`, `weight`, bounding `BOX`, and the lowest-id `POINT` (id in `first`)."""
        aggregations = [
            "count(*) AS size",
            "sum(weight) AS weight",
            "min(point) AS first",
        ]
        for name in self.features:
            aggregations += [
                f"min_by({name}, point) {name}",
                f"min({name}) low_{name}",
                f"max({name}) high_{name}",
            ]
        return points.groupBy(*keys).agg(*map(F.expr, aggregations))

    def partly_in_reach(self, a: Extent, b: Extent) -> str:
        """Return a SQL predicate that is true if the minimum distance between two extents is at most `eps`."""
        return _within_eps_sql(
            [
                f"greatest(0, {a.low}{x} - {b.high}{x}, {b.low}{x} - {a.high}{x})"
                for x in self.features
            ]
        )

    def wholly_in_reach(self, a: Extent, b: Extent) -> str:
        """Return a SQL predicate that is true if the maximum distance between two extents is at most `eps`."""
        return _within_eps_sql(
            [
                f"greatest({a.high}{x} - {b.low}{x}, {b.high}{x} - {a.low}{x})"
                for x in self.features
            ]
        )

    def cells_in_reach(
        self, probes: DataFrame, extent: Extent, cells: Counted, join_key: str
    ) -> DataFrame:
        """Join each probe to the cells that match on `join_key` and are at least partly within `eps`, as `other`."""
        block_cols = [f"block_{name}" for name in self.features]
        radius_sql = "eps * 1.000001D"
        for name, block_col in zip(self.features, block_cols):
            first_block = self._block(
                f"floor(({extent.low}{name} - {radius_sql}) / {self._side})"
            )
            last_block = self._block(
                f"floor(({extent.high}{name} + {radius_sql}) / {self._side})"
            )
            probes = probes.selectExpr(
                "*", f"explode(sequence({first_block}, {last_block})) AS {block_col}"
            )
        block_exprs = [
            f"{self._block(f'cell[{axis}]')} AS {block_col}"
            for axis, block_col in enumerate(block_cols)
        ]
        pairs = probes.join(
            cells.lookup().selectExpr(join_key, *block_exprs, "struct(*) AS other"),
            [join_key, *block_cols],
        )
        return pairs.filter(self.partly_in_reach(extent, BOX.inside("other"))).drop(
            *block_cols
        )

    def points_in_reach(
        self,
        probes: DataFrame,
        points: DataFrame,
        cells: Counted,
        join_key: str,
        *extra_cols: str,
    ) -> DataFrame:
        """Join each probe's `point` to all `points` within `eps`, with the matched point's weight as `copies`.

        `cells` holds the bounding boxes of `points`. `extra_cols` names the columns of `cells` to pass through.
        """
        neighbour_cells = self.cells_in_reach(probes, POINT, cells, join_key)
        cell_cols = [f"other.{name}" for name in ("cell", "size", *extra_cols)]
        neighbour_cells = checkpoint_and_count(
            neighbour_cells.selectExpr(
                *dict.fromkeys([join_key, "eps", "point", *self.features, *cell_cols])
            )
        )
        candidates = points.selectExpr(
            join_key,
            "cell",
            "weight AS copies",
            *[f"{x} AS their_{x}" for x in self.features],
        )
        pairs = join_with_key_counts(
            candidates,
            neighbour_cells,
            [join_key, "cell"],
            "size",
            F.array(*candidates.columns[3:]),
        )
        return pairs.filter(self.wholly_in_reach(POINT, Extent("their_", "their_")))

    def _block(self, cell_sql: str) -> str:
        return f"floor({cell_sql} / {self._cells_per_block})"


def _within_eps_sql(differences: Sequence[str]) -> str:
    return f"sqrt({' + '.join(f'pow({difference}, 2)' for difference in differences)}) <= eps"
