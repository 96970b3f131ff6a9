"""DuckDB reference SQL for the clean table, view and incident count queries."""

from wherewhen.queries.maps_sql import HEX_DENSITY
from wherewhen.queries.rules_sql import (
    PERIODS,
    HOURLY_SIGNATURE_SELECT,
    VIEW_CTES,
    ranked_classes,
)

CLEAN_INCIDENTS = f"""
    WITH {VIEW_CTES}
    SELECT row_id, lat, lon, geo_valid, hour, minute, has_exact_hour, reported_period, category,
        occurred_at, year, district
    FROM clean"""

CLEAN_TABLE_BY_YEAR = f"""
    WITH {VIEW_CTES}
    SELECT year, count(*) AS n, count(*) FILTER (geo_valid) AS n_geo_valid, count(hour) AS n_exact_hour,
        count(DISTINCT category) AS n_classes, min(row_id) AS min_row_id, max(row_id) AS max_row_id, true AS reused
    FROM clean GROUP BY year"""

GEO_VIEW = f"WITH {VIEW_CTES} SELECT * FROM geo"

SUPERVISED_VIEW = f"WITH {VIEW_CTES} SELECT * FROM supervised"

EXPLORATORY_VIEW = f"WITH {VIEW_CTES} SELECT * FROM exploratory"

DATASET_SUMMARY = f"""
    WITH {VIEW_CTES}
    SELECT count(*) AS n_rows, (SELECT count(*) FROM geo) AS n_geo_valid, count(hour) AS n_exact_hour,
        (SELECT count(*) FROM supervised) AS n_supervised,
        (SELECT count(DISTINCT category) FROM supervised) AS n_supervised_classes,
        (SELECT count(*) FROM exploratory) AS n_exploratory,
        (SELECT count(*) FROM exploratory WHERE hour_imputed) AS n_imputed,
        count(DISTINCT category) AS n_classes
    FROM clean"""

QUALITY_BY_DISTRICT = f"""
    WITH {VIEW_CTES}
    SELECT district, year, count(*) AS n,
        count(*) FILTER (lat + lon IS NULL) AS n_unparsed,
        count(*) FILTER (sign(lat) * sign(lon) = 0) AS n_zero,
        count(*) FILTER (sign(lat) * sign(lon) != 0 AND NOT geo_valid) AS n_outside,
        count(hour) FILTER (geo_valid) AS n_exact,
        count(*) FILTER (geo_valid AND hour IS NULL AND reported_period != 'indeterminado') AS n_imputed,
        count(*) FILTER (geo_valid) - n_exact - n_imputed AS n_no_time,
        (n_exact + n_imputed) / n AS usable_share
    FROM clean GROUP BY district, year"""

CLASS_COUNTS = f"""
    WITH {VIEW_CTES}
    SELECT category, total AS n, total / sum(total) OVER () AS share, class_rank AS rank, class_rank <= 15 AS in_top15
    FROM {ranked_classes("clean")}"""

CLASS_IMBALANCE = f"""
    SELECT count(*) AS n_classes, first(category ORDER BY rank) AS largest_class, max(n) AS largest_n,
        first(category ORDER BY n, category) AS smallest_class, min(n) AS smallest_n, max(n) / min(n) AS ratio
    FROM ({CLASS_COUNTS}) HAVING count(*) > 0"""

HOUR_HISTOGRAM = f"""
    WITH {VIEW_CTES}
    SELECT hour, count(row_id) AS n
    FROM (SELECT range::INTEGER AS hour FROM range(24)) LEFT JOIN exact USING (hour) GROUP BY hour"""

PERIOD_HISTOGRAM = f"""
    WITH {VIEW_CTES}
    SELECT period, position, label, count(row_id) AS n
    FROM {PERIODS} LEFT JOIN exploratory USING (period) GROUP BY ALL"""

HOURLY_SIGNATURE = f"WITH {VIEW_CTES} {HOURLY_SIGNATURE_SELECT}"

WIDE_HOURLY_SIGNATURE = f"""
    SELECT category, class_rank, sum(n)::BIGINT AS n,
        {", ".join(f"max(share) FILTER (hour = {hour}) AS h{hour:02d}" for hour in range(24))}
    FROM ({HOURLY_SIGNATURE}) GROUP BY ALL"""

HOUR_ENCODINGS = f"WITH {VIEW_CTES} SELECT DISTINCT hour, hour_norm, hour_sin, hour_cos FROM supervised"

CHART_ITEMS = f"""
    SELECT 'class_counts' AS chart, category AS item, n, NULL::DOUBLE AS ratio FROM ({CLASS_COUNTS})
    UNION ALL SELECT 'top_classes', category, n, NULL FROM ({CLASS_COUNTS}) WHERE in_top15
    UNION ALL SELECT 'class_imbalance', 'all', n_classes, ratio FROM ({CLASS_IMBALANCE})
    UNION ALL SELECT 'hour_histogram', printf('%02d', hour), n, NULL FROM ({HOUR_HISTOGRAM})
    UNION ALL SELECT 'period_histogram', period, n, NULL FROM ({PERIOD_HISTOGRAM})
    UNION ALL SELECT 'hourly_signature', printf('%s|%02d', category, hour), n, share FROM ({HOURLY_SIGNATURE})
    UNION ALL SELECT 'hex_density', printf('%d|%d', hex_x, hex_y), n, NULL FROM ({HEX_DENSITY})
    UNION ALL SELECT 'scatter_sample', 'all', least(count(*), 40000), NULL FROM ({EXPLORATORY_VIEW})"""
