"""DuckDB reference SQL for the feature scaling, encoding and train/test split queries."""

from wherewhen.queries.rules_sql import REQUEST_CTES, VIEW_CTES, ranked_classes

_FEATURES = ("lat", "lon", "hour_sin", "hour_cos")


def _scaled_features_sql(offset: str, divisor: str) -> str:
    """Build a SQL list expression of the four features, scaled using statistics from the exploratory view."""
    has_variance = "max({0}) > min({0})"
    template = f"({{0}} - (SELECT {offset} FROM exploratory)) / (SELECT if({has_variance}, {divisor}, 1) FROM exploratory)"
    return f"[{', '.join(map(template.format, _FEATURES))}]"


STANDARD_SCALED_EXPR = _scaled_features_sql("favg({0})", "stddev_pop({0})")
_MINMAX_SCALED_EXPR = _scaled_features_sql("min({0})", "max({0}) - min({0})")

# Train and test row counts per class for a stratified 75/25 split.
SPLIT_QUOTA_CTES = """
    sized AS (
        SELECT category, count(*) AS size, sum(count(*)) OVER () AS total, (sum(count(*)) OVER () + 3) // 4 AS held_out
        FROM supervised GROUP BY category),
    quotas AS (
        SELECT category, (size - test)::BIGINT AS n_train, test::BIGINT AS n_test
        FROM (
            SELECT *, held_out * size // total + (row_number() OVER (ORDER BY held_out * size % total DESC, category)
                <= held_out - sum(held_out * size // total) OVER ())::INTEGER AS test
            FROM sized))"""

STANDARD_FEATURES = f"""
    WITH {VIEW_CTES}
    SELECT row_id, z[1] AS z_lat, z[2] AS z_lon, z[3] AS z_sin, z[4] AS z_cos
    FROM (SELECT row_id, {STANDARD_SCALED_EXPR} AS z FROM exploratory)"""

MINMAX_FEATURES = f"""
    WITH {VIEW_CTES}
    SELECT row_id, x[1] AS lat_norm, x[2] AS lon_norm, x[3] AS sin_norm, x[4] AS cos_norm, hour_norm
    FROM (SELECT row_id, {_MINMAX_SCALED_EXPR} AS x, hour_norm FROM exploratory)"""

REQUEST_FEATURES = f"""
    WITH {VIEW_CTES}, {REQUEST_CTES}
    SELECT request_id, [{", ".join(_FEATURES)}] AS raw, {STANDARD_SCALED_EXPR} AS standard, {_MINMAX_SCALED_EXPR} AS minmax
    FROM requests WHERE status = 'ok' AND EXISTS (FROM exploratory)"""

ONE_HOT_CLASSES = f"""
    WITH {VIEW_CTES},
    lumps AS (
        SELECT row_id, if(class_rank <= 8, category, 'OUTROS_AGRUPADOS') AS lumped
        FROM clean LEFT JOIN {ranked_classes("clean")} USING (category))
    SELECT row_id, lumped, 'nat_' || lumped AS column_name, list_position(vocabulary, lumped) - 1 AS position,
        [entry = lumped FOR entry IN vocabulary] AS flags
    FROM (SELECT *, (SELECT list(DISTINCT lumped ORDER BY lumped) FROM lumps) AS vocabulary FROM lumps)"""

INDEXED_LABELS = f"""
    WITH {VIEW_CTES}
    SELECT row_id, (dense_rank() OVER (ORDER BY category) - 1)::INTEGER AS label, category,
        [{", ".join(_FEATURES)}] AS features
    FROM supervised"""

BALANCED_WEIGHTS = f"""
    WITH {VIEW_CTES}, {SPLIT_QUOTA_CTES}
    SELECT *, sum(n_train) OVER () / (count(*) OVER () * n_train) AS weight FROM quotas"""
