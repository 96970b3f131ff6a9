"""DuckDB reference SQL for the map queries."""

from wherewhen.queries.rules_sql import (
    IN_FOCUS,
    PERIODS,
    VIEW_CTES,
    cell,
    ranked_classes,
)

_CELL_COLUMNS = "cell_y, cell_x, cell_lat, cell_lon, n, weight"


def _heat_map_sql(
    source: str,
    step: float,
    min_count: int,
    frame_columns: str = "",
    max_cells: int | None = None,
) -> str:
    select_prefix, partition_clause = (
        (f"{frame_columns},", f"PARTITION BY {frame_columns}")
        if frame_columns
        else ("", "")
    )
    qualify_clause = (
        f"QUALIFY row_number() OVER ({partition_clause} ORDER BY n DESC, cell_y, cell_x) <= {max_cells}"
        if max_cells
        else ""
    )
    return f"""
        WITH {VIEW_CTES},
        cells AS (
            SELECT {select_prefix} {cell("lat", step)} AS cell_y, {cell("lon", step)} AS cell_x, count(*) AS n
            FROM {source} GROUP BY ALL)
        SELECT {select_prefix} cell_y, cell_x, round(cell_y * {step}::DOUBLE, 5) AS cell_lat,
            round(cell_x * {step}::DOUBLE, 5) AS cell_lon, n, n / max(n) OVER ({partition_clause}) AS weight
        FROM cells WHERE n >= {min_count} {qualify_clause}"""


CITY_DENSITY = _heat_map_sql("geo", 0.0025, 2)

FOCUS_DENSITY = _heat_map_sql(f"geo WHERE {IN_FOCUS}", 0.0006, 1)

OUTSIDE_FOCUS_DENSITY = _heat_map_sql(f"geo WHERE NOT {IN_FOCUS}", 0.0025, 2)

DENSITY_BY_PERIOD = _heat_map_sql(
    f"exploratory JOIN {PERIODS} USING (period)", 0.004, 2, "period, label", 2500
)

DENSITY_BY_HOUR = _heat_map_sql(
    "(SELECT *, printf('%02dh', hour) AS label FROM exact)",
    0.004,
    2,
    "hour, label",
    2200,
)

DENSITY_BY_CLASS = _heat_map_sql(
    f"geo JOIN {ranked_classes('geo')} USING (category) WHERE class_rank <= 6",
    0.003,
    2,
    "category, class_rank",
    3500,
)

DENSITY_LAYERS = f"""
    SELECT 'city_density' AS layer, 'all' AS frame, {_CELL_COLUMNS} FROM ({CITY_DENSITY})
    UNION ALL SELECT 'focus_density', 'all', {_CELL_COLUMNS} FROM ({FOCUS_DENSITY})
    UNION ALL SELECT 'outside_focus_density', 'all', {_CELL_COLUMNS} FROM ({OUTSIDE_FOCUS_DENSITY})
    UNION ALL SELECT 'density_by_class', category, {_CELL_COLUMNS} FROM ({DENSITY_BY_CLASS})
    UNION ALL SELECT 'density_by_period', period, {_CELL_COLUMNS} FROM ({DENSITY_BY_PERIOD})
    UNION ALL SELECT 'density_by_hour', label, {_CELL_COLUMNS} FROM ({DENSITY_BY_HOUR})"""

HEX_DENSITY = f"""
    WITH {VIEW_CTES},
    placed AS (
        SELECT 40 + (lon + 46.6::DOUBLE) / 0.007500000015::DOUBLE AS u, (lat + 24.1::DOUBLE) * 57.5 AS v,
            round_even(u, 0) AS au, round_even(v, 0) AS av, ceil(u) - 0.5 AS bu, floor(v) + 0.5 AS bv,
            (u - au) ^ 2 + 3 * (v - av) ^ 2 < (u - bu) ^ 2 + 3 * (v - bv) ^ 2 AS at_node,
            (2 * if(at_node, au, bu))::INTEGER AS hex_x, (2 * if(at_node, av, bv))::INTEGER AS hex_y
        FROM exploratory)
    SELECT hex_x, hex_y, (hex_x / 2 - 40) * 0.007500000015 - 46.6 AS centre_lon,
        hex_y / 2 / 57.5 - 24.1 AS centre_lat, count(*) AS n
    FROM placed GROUP BY hex_x, hex_y"""

FOCUS_REGIONS = f"""
    WITH {VIEW_CTES}
    SELECT region, count(row_id) AS n, count(row_id) / nullif((SELECT count(*) FROM geo), 0) AS share
    FROM (VALUES ('inside'), ('outside')) regions(region)
    LEFT JOIN geo ON region = if({IN_FOCUS}, 'inside', 'outside') GROUP BY region"""

HOTSPOT_OVERLAP = f"""
    WITH cells AS (
        SELECT 'class' AS layer, category AS frame, {_CELL_COLUMNS} FROM ({DENSITY_BY_CLASS})
        UNION ALL SELECT 'period', period, {_CELL_COLUMNS} FROM ({DENSITY_BY_PERIOD})),
    frames AS (
        SELECT layer, frame, list(printf('%d|%d', cell_y, cell_x) ORDER BY n DESC, cell_y, cell_x)[:100] AS hot
        FROM cells GROUP BY layer, frame)
    SELECT a.layer, a.frame AS frame_a, b.frame AS frame_b, len(a.hot) AS n_a, len(b.hot) AS n_b,
        len(list_intersect(a.hot, b.hot)) AS n_shared, n_shared / (n_a + n_b - n_shared) AS overlap
    FROM frames a JOIN frames b ON a.layer = b.layer AND a.frame < b.frame"""

PERIOD_CELL_COUNTS = f"""
    WITH {VIEW_CTES}
    SELECT period, {cell("lat", 0.004)} AS cell_y, {cell("lon", 0.004)} AS cell_x,
        count(*) AS n, count(*) FILTER (hour_imputed) AS n_imputed
    FROM exploratory GROUP BY ALL"""

CLASS_EXCESS = f"""
    WITH {VIEW_CTES},
    cells AS (
        SELECT period, category, {cell("lat", 0.004)} AS cell_y, {cell("lon", 0.004)} AS cell_x, count(*) AS n
        FROM exploratory WHERE category IS NOT NULL GROUP BY ALL),
    shared AS (
        SELECT *, sum(n) OVER (PARTITION BY period, category) / sum(n) OVER (PARTITION BY period) AS p FROM cells),
    areas AS (
        SELECT own.*, sum(near.n) FILTER (near.category = own.category)::BIGINT AS n_class, sum(near.n)::BIGINT AS n_all
        FROM shared own JOIN cells near
            ON near.period = own.period AND abs(near.cell_y - own.cell_y) <= 1 AND abs(near.cell_x - own.cell_x) <= 1
        GROUP BY ALL)
    SELECT * EXCLUDE (p), n_all * p AS expected, n_class / expected AS lift,
        CASE WHEN p < 1 THEN (n_class - expected) / sqrt(expected * (1 - p)) END AS z
    FROM areas"""
