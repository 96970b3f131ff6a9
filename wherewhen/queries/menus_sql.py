"""DuckDB reference SQL for the request and menu queries."""

from wherewhen.queries.rules_sql import REQUEST_CTES, VIEW_CTES
from wherewhen.queries.scores_sql import PLACE_KEY_EXPR
from wherewhen.settings import SPOKEN_LABELS

_LABEL_LOOKUP_EXPR = "CASE category {} END".format(
    " ".join(
        f"WHEN '{category}' THEN '{label}'" for category, label in SPOKEN_LABELS.items()
    )
)
_SPOKEN_LABEL_EXPR = (
    f"coalesce({_LABEL_LOOKUP_EXPR}, upper(category[1]) || lower(category[2:]))"
)

_MENU_CTES = f"""
    {VIEW_CTES}, {REQUEST_CTES},
    counts AS (
        SELECT basis, category, count(*) AS n
        FROM (SELECT category, unnest(['all', {PLACE_KEY_EXPR} || period]) AS basis FROM supervised) GROUP BY ALL),
    ranked AS (
        SELECT basis, category, sum(n) OVER (PARTITION BY basis) AS total, coalesce(n, 0) AS size, {_SPOKEN_LABEL_EXPR} AS spoken,
            row_number() OVER (PARTITION BY basis ORDER BY coalesce(n, 0) DESC, category DESC) AS place
        FROM (
            SELECT basis, unnest((SELECT list(DISTINCT category) FROM supervised)) AS category
            FROM (SELECT DISTINCT basis FROM counts))
        LEFT JOIN counts USING (basis, category)),
    menus AS (
        SELECT basis, total::BIGINT AS n_basis, list(category ORDER BY place) AS top_classes,
            list(size / total ORDER BY place) AS top_probabilities,
            'Central de emergência. Escolha o motivo da chamada: '
                || string_agg(printf('%d. %s.', place, spoken), ' ' ORDER BY place) FILTER (place <= 2)
                || printf(' %d. Falar com atendente.', least(count(*), 2) + 1) AS menu
        FROM ranked WHERE place <= 3 GROUP BY basis, total),
    answers AS (
        SELECT request_id, n_basis, top_classes, top_probabilities, menu
        FROM (
            SELECT request_id, if({PLACE_KEY_EXPR} || period IN (SELECT basis FROM counts), {PLACE_KEY_EXPR} || period, 'all') AS basis
            FROM requests WHERE status = 'ok')
        JOIN menus USING (basis))"""

CHECKED_REQUESTS = f"WITH {REQUEST_CTES} SELECT request_id, hour, status FROM requests"

SPOKEN_CLASSES = f"""
    WITH {VIEW_CTES}
    SELECT DISTINCT category, {_SPOKEN_LABEL_EXPR} AS spoken, {_LABEL_LOOKUP_EXPR} IS NOT NULL AS is_listed
    FROM clean WHERE category IS NOT NULL"""

FREQUENCY_MENUS = f"WITH {_MENU_CTES} SELECT * FROM answers"

HOURLY_OFFERS = f"""
    WITH {_MENU_CTES}
    SELECT date_trunc('hour', received_at) AS hour_start, status, top_classes[1] AS first_class, count(*) AS n
    FROM requests LEFT JOIN answers USING (request_id) GROUP BY ALL"""
