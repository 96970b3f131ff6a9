"""DuckDB reference SQL for the clustering queries on the trial centres."""

from wherewhen.queries.features_sql import STANDARD_SCALED_EXPR
from wherewhen.queries.rules_sql import HOUR_ENCODINGS, PERIODS, VIEW_CTES

_CENTROID_EXPR = "[favg(z[1]), favg(z[2]), favg(z[3]), favg(z[4])]"

_CLUSTER_MEMBER_CTES = f"""
    {VIEW_CTES},
    guesses AS (
        SELECT k, centre_id, latitude AS lat, longitude AS lon, hora AS hour, {HOUR_ENCODINGS} FROM trial_centres),
    centres AS (SELECT k, centre_id, {STANDARD_SCALED_EXPR} AS position FROM guesses),
    points AS (SELECT *, {STANDARD_SCALED_EXPR} AS z FROM exploratory),
    members AS (
        SELECT * EXCLUDE (centre), centre.k, centre.centre_id AS cluster, list_distance(z, centre.position) AS distance
        FROM (SELECT *, unnest((SELECT list(centres) FROM centres)) AS centre FROM points)
        QUALIFY row_number() OVER (PARTITION BY row_id, centre.k ORDER BY distance, centre.centre_id) = 1)"""

NEAREST_CENTRES = f"WITH {_CLUSTER_MEMBER_CTES} SELECT row_id, cluster, distance FROM members WHERE k = 9"

VALIDITY_SCORES = f"""
    WITH {_CLUSTER_MEMBER_CTES},
    centroids AS (SELECT k, cluster, {_CENTROID_EXPR} AS centroid FROM members GROUP BY k, cluster),
    clusters AS (
        SELECT k, cluster, centroid, count(*) AS size, fsum(distance ^ 2) AS inertia,
            favg(list_distance(z, centroid)) AS spread, fsum(list_distance(z, centroid) ^ 2) AS scatter
        FROM members JOIN centroids USING (k, cluster) GROUP BY k, cluster, centroid),
    compared AS (
        SELECT *, size * list_distance(centroid, (SELECT {_CENTROID_EXPR} FROM points)) ^ 2 AS apart,
            (SELECT max(coalesce((a.spread + b.spread) / nullif(list_distance(a.centroid, b.centroid), 0), 0))
                FROM clusters b WHERE b.k = a.k) AS worst
        FROM clusters a),
    sets AS (
        SELECT k, count(*) AS m, sum(size) AS n, sum(inertia) AS inertia, avg(worst) AS worst,
            sum(apart) AS apart, sum(scatter) AS scatter
        FROM compared GROUP BY k)
    SELECT k, m::INTEGER AS n_clusters, inertia, if(m >= 2 AND m < n, worst, NULL) AS davies_bouldin,
        if(m >= 2 AND m < n, if(scatter = 0, 1, apart / (m - 1) / (scatter / (n - m))), NULL) AS calinski_harabasz
    FROM sets"""

CLUSTER_PROFILE = f"""
    WITH {_CLUSTER_MEMBER_CTES},
    nine AS (SELECT * FROM members WHERE k = 9),
    main_periods AS (
        SELECT cluster, label AS period_label FROM nine JOIN {PERIODS} USING (period) GROUP BY cluster, period, label
        QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC, period) = 1),
    leaders AS (
        SELECT cluster, list(printf('%s (%d)', category, n) ORDER BY n DESC, category)[:3] AS texts
        FROM (SELECT cluster, category, count(*) AS n FROM nine WHERE category IS NOT NULL GROUP BY ALL)
        GROUP BY cluster)
    SELECT cluster, count(*) AS n, round_even(100 * count(*) / (SELECT count(*) FROM nine), 2) AS pct,
        round_even(favg(lat), 5) AS lat_centre, round_even(favg(lon), 5) AS lon_centre,
        round_even(avg(hour), 1) AS hour_mean, median(hour)::DOUBLE AS hour_median, period_label,
        coalesce(array_to_string(texts, '; '), '') AS top_classes
    FROM nine JOIN main_periods USING (cluster) LEFT JOIN leaders USING (cluster)
    GROUP BY cluster, period_label, texts"""
