"""DuckDB reference SQL for the expected results of the baseline and evaluation queries."""

from wherewhen.queries.clusters_sql import VALIDITY_SCORES
from wherewhen.queries.features_sql import SPLIT_QUOTA_CTES
from wherewhen.queries.rules_sql import VIEW_CTES, cell

PLACE_KEY_EXPR = f"printf('%d|%d', {cell('lat', 0.02)}, {cell('lon', 0.02)})"

_METRIC_NAMES = (
    "accuracy, balanced_accuracy, f1_macro, f1_weighted, top_2_accuracy, top_3_accuracy"
)

# Computes predictions and metrics from the `shares` (model, basis, class, share) and `asked` (model, basis, category) CTEs.
_SCORING_CTES = """
    answers AS (
        SELECT model, basis, first(class ORDER BY share DESC, class) AS prediction,
            list(share ORDER BY class) AS probability, list(class ORDER BY share DESC, class DESC) AS choices
        FROM shares GROUP BY model, basis),
    scored AS (SELECT *, list_position(choices, category) AS place FROM asked JOIN answers USING (model, basis)),
    per_class AS (
        SELECT model, name, count(*) FILTER (category = name) AS support,
            count(*) FILTER (category = name AND prediction = name) AS correct,
            correct / greatest(count(*) FILTER (prediction = name), 1) AS precision,
            correct / greatest(support, 1) AS recall,
            if(correct = 0, 0, 2 * precision * recall / (precision + recall)) AS f1
        FROM (SELECT *, unnest(list_distinct([category, prediction])) AS name FROM scored) GROUP BY model, name),
    metrics AS (
        SELECT * FROM (
            SELECT model, count(*) AS n, avg((category = prediction)::INTEGER) AS accuracy,
                avg((place <= 2)::INTEGER) AS top_2_accuracy, avg((place <= 3)::INTEGER) AS top_3_accuracy
            FROM scored GROUP BY model)
        JOIN (
            SELECT model, avg(recall) FILTER (support > 0) AS balanced_accuracy, avg(f1) AS f1_macro,
                sum(f1 * support) / sum(support) AS f1_weighted
            FROM per_class GROUP BY model) USING (model))"""

_FREQUENCY_MODEL_CTES = f"""
    {VIEW_CTES},
    grouped AS (
        SELECT *, unnest(['prior', 'time', 'place', 'place_time']) AS model,
            unnest(['all', period, {PLACE_KEY_EXPR}, {PLACE_KEY_EXPR} || period]) AS basis
        FROM supervised),
    past AS (SELECT basis, category AS class, count(*) AS n FROM grouped WHERE year < 2021 GROUP BY ALL),
    asked AS (
        SELECT * REPLACE (if(basis IN (SELECT basis FROM past), basis, 'all') AS basis)
        FROM grouped WHERE year >= 2021 AND EXISTS (FROM past)),
    shares AS (
        SELECT model, basis, class, coalesce(n, 0) / sum(n) OVER (PARTITION BY model, basis) AS share
        FROM (
            SELECT *, unnest((SELECT list(DISTINCT category) FROM supervised)) AS class
            FROM (SELECT DISTINCT model, basis FROM asked))
        LEFT JOIN past USING (basis, class)),
    {_SCORING_CTES}"""

BASELINE_SCORES = f"""
    WITH {VIEW_CTES}, {SPLIT_QUOTA_CTES},
    shares AS (
        SELECT unnest(['majority', 'prior']) AS model, 'all' AS basis, class, unnest([certain, common]) AS share
        FROM (
            SELECT category AS class, (row_number() OVER (ORDER BY n_train DESC, category) = 1)::DOUBLE AS certain,
                n_train / sum(n_train) OVER () AS common
            FROM quotas QUALIFY count(*) OVER () >= 2)),
    asked AS (
        SELECT unnest(['majority', 'prior']) AS model, 'all' AS basis, category
        FROM (SELECT category, unnest(range(n_test)) FROM quotas)),
    {_SCORING_CTES}
    SELECT model, prediction, probability, {_METRIC_NAMES} FROM answers JOIN metrics USING (model)"""

FREQUENCY_SCORES = f"WITH {_FREQUENCY_MODEL_CTES} SELECT model, row_id, category, prediction, probability FROM scored"

CLASSIFICATION_METRICS = f"""
    WITH {_FREQUENCY_MODEL_CTES} SELECT model, n, accuracy, balanced_accuracy, f1_macro, f1_weighted FROM metrics"""

TOP_K_ACCURACY = f"WITH {_FREQUENCY_MODEL_CTES} SELECT model, n, top_2_accuracy, top_3_accuracy FROM metrics"

CONFUSION_MATRIX = f"""
    WITH {_FREQUENCY_MODEL_CTES},
    pairs AS (
        SELECT true_class, unnest((SELECT list(DISTINCT category) FROM supervised)) AS predicted_class
        FROM (SELECT DISTINCT category AS true_class FROM supervised))
    SELECT true_class, predicted_class, count(row_id) AS n,
        count(row_id) / greatest(sum(count(row_id)) OVER (PARTITION BY true_class), 1) AS share
    FROM pairs LEFT JOIN scored ON model = 'place_time' AND category = true_class AND prediction = predicted_class
    GROUP BY true_class, predicted_class"""

CLASS_REPORT = f"""
    WITH {_FREQUENCY_MODEL_CTES},
    lines AS (SELECT *, sum(support) OVER () AS total FROM per_class WHERE model = 'place_time')
    SELECT 'class' AS kind, name, precision, recall, f1, support FROM lines
    UNION ALL SELECT 'summary', 'accuracy', accuracy, accuracy, accuracy, n FROM metrics WHERE model = 'place_time'
    UNION ALL SELECT 'summary', 'macro avg', avg(precision), avg(recall), avg(f1), total::BIGINT
        FROM lines GROUP BY total
    UNION ALL SELECT 'summary', 'weighted avg', sum(precision * support) / total, sum(recall * support) / total,
        sum(f1 * support) / total, total::BIGINT FROM lines GROUP BY total"""

_METRIC_VALUES = f"""
    WITH {_FREQUENCY_MODEL_CTES} SELECT model, metric, value FROM metrics UNPIVOT (value FOR metric IN ({_METRIC_NAMES}))"""

BEST_MODELS = f"""
    WITH scores AS ({_METRIC_VALUES})
    SELECT metric, own.model, own.value AS score, prior.value AS baseline_score,
        own.value - prior.value > 1e-12 AS beats_baseline
    FROM scores own JOIN scores prior USING (metric) WHERE own.model != 'prior' AND prior.model = 'prior'
    QUALIFY row_number() OVER (PARTITION BY metric
        ORDER BY round(own.value, 14) DESC, list_position(['time', 'place', 'place_time'], own.model)) = 1"""

MENU_HIT_RATES = f"""
    WITH {_FREQUENCY_MODEL_CTES}
    SELECT district, period, n, hits / n AS hit_rate, usual / n AS baseline_hit_rate, hits - usual AS extra_hits
    FROM (
        SELECT district, period, count(DISTINCT row_id) AS n,
            count(*) FILTER (model = 'place_time' AND place <= 2) AS hits,
            count(*) FILTER (model = 'prior' AND place <= 2) AS usual
        FROM scored GROUP BY district, period)"""

PUBLISHED_METRICS = f"""
    SELECT 'clustering' AS document, k::VARCHAR AS subject, metric, value
    FROM ({VALIDITY_SCORES}) UNPIVOT INCLUDE NULLS (value FOR metric IN (inertia, davies_bouldin, calinski_harabasz))
    UNION ALL SELECT 'models', * FROM ({_METRIC_VALUES})"""
