"""DuckDB reference SQL for the expected results of the preparation queries."""

from wherewhen.queries import rules_sql as rules
from wherewhen.settings import NULL_TOKENS, PREPARED_COLUMNS, REPORT_COLUMNS

_PREPARED_SELECT_LIST = ", ".join(PREPARED_COLUMNS)
_STRING_COLUMNS = [name for name in PREPARED_COLUMNS if name != "numero_logradouro"]

_CLOCK_TIME_EXPR = r"""CASE WHEN regexp_matches(hora_ocorrencia_bo, '(?s)^\d\d.\d\d.\d\d')
    AND hora_ocorrencia_bo[1:2] < '24' AND hora_ocorrencia_bo[4:5] < '60' AND hora_ocorrencia_bo[7:8] < '60'
    THEN concat_ws(':', hora_ocorrencia_bo[1:2], hora_ocorrencia_bo[4:5], hora_ocorrencia_bo[7:8]) END"""


def _forward_fill_sql(column: str, partition_key: str) -> str:
    window_spec = f"PARTITION BY {partition_key} ORDER BY layout DESC, row_id ROWS UNBOUNDED PRECEDING"
    return f"CASE WHEN {partition_key} IS NULL THEN {column} ELSE last_value({column} IGNORE NULLS) OVER ({window_spec}) END"


def _fill_source_sql(column: str) -> str:
    return f"""CASE WHEN own_{column} IS NOT NULL THEN 'own' WHEN street_{column} IS NOT NULL THEN 'street'
        WHEN {column} IS NOT NULL THEN 'district' ELSE 'none' END AS {column}_source"""


_PREPARATION_CTES = rf"""
    stacked AS (
        SELECT 'old' AS layout, * FROM reports_old UNION ALL BY NAME SELECT 'new' AS layout, * FROM reports_new),
    city AS (
        SELECT * REPLACE (coalesce(descr_periodo, desc_periodo) AS descr_periodo)
        FROM stacked WHERE {rules.number("cod_ibge")} = 3550308),
    spelled AS (
        SELECT * REPLACE (
            {_CLOCK_TIME_EXPR} AS hora_ocorrencia_bo,
            coalesce(try_cast(trunc({rules.number("numero_logradouro")}) AS BIGINT), 0) AS numero_logradouro,
            {rules.normalize_text_sql("bairro")} AS bairro,
            regexp_replace({rules.normalize_text_sql("logradouro")}, '(?s)([A-Z0-9_ -]),.*', '\1') AS logradouro,
            {rules.normalize_text_sql("natureza_apurada")} AS natureza_apurada)
        FROM city),
    standard AS (
        SELECT * REPLACE ({", ".join(f"nullif({name}, 'NUL,L') AS {name}" for name in _STRING_COLUMNS)}) FROM spelled),
    by_street AS (
        SELECT *, latitude AS own_latitude, longitude AS own_longitude,
            {_forward_fill_sql("latitude", "logradouro")} AS street_latitude, {_forward_fill_sql("longitude", "logradouro")} AS street_longitude
        FROM standard),
    filled AS (
        SELECT * REPLACE (
            {_forward_fill_sql("street_latitude", "bairro")} AS latitude, {_forward_fill_sql("street_longitude", "bairro")} AS longitude)
        FROM by_street),
    prepared AS (SELECT * FROM filled WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""

STACKED_REPORTS = f"WITH {_PREPARATION_CTES} SELECT layout, row_id, {', '.join(REPORT_COLUMNS)} FROM stacked"

CITY_REPORTS = (
    f"WITH {_PREPARATION_CTES} SELECT layout, row_id, {_PREPARED_SELECT_LIST} FROM city"
)

PREPARED_REPORTS = f"WITH {_PREPARATION_CTES} SELECT layout, row_id, {_PREPARED_SELECT_LIST} FROM prepared"

STANDARD_ADDRESSES = f"WITH {_PREPARATION_CTES} SELECT layout, row_id, bairro, logradouro, numero_logradouro FROM standard"

STANDARD_TIMES = f"""
    WITH {_PREPARATION_CTES},
    timed AS (
        SELECT *, {_CLOCK_TIME_EXPR} AS clock, clock[1:2]::INTEGER AS hour,
            {rules.reported_period("descr_periodo")} AS reported_period
        FROM city)
    SELECT layout, row_id, clock,
        CASE WHEN clock IS NOT NULL THEN 'valid' WHEN coalesce(hora_ocorrencia_bo, 'NUL,L') = 'NUL,L' THEN 'missing'
            ELSE 'malformed' END AS status,
        reported_period, nullif(reported_period, 'indeterminado') = {rules.PERIOD_OF_HOUR} AS agrees
    FROM timed"""

CLASS_SPELLINGS = f"""
    WITH {_PREPARATION_CTES},
    spellings AS (
        SELECT natureza_apurada AS spelling, nullif({rules.normalize_text_sql("natureza_apurada")}, 'NUL,L') AS plain, count(*) AS n
        FROM city WHERE natureza_apurada IS NOT NULL GROUP BY ALL)
    SELECT *, n / sum(n) OVER (PARTITION BY category) AS share
    FROM (SELECT spelling, {rules.category("plain")} AS category, n FROM spellings)"""

FILLED_COORDINATES = f"""
    WITH {_PREPARATION_CTES}
    SELECT layout, row_id, latitude, longitude, {_fill_source_sql("latitude")}, {_fill_source_sql("longitude")} FROM filled"""


def _fill_candidates_sql(source: str, partition_key: str) -> str:
    def parse_coordinate(column: str) -> str:
        return rules.number(f"replace({column}, ',', '.')")

    return f"""
        SELECT '{source}' AS source, {parse_coordinate("lent_lat")} AS lat, {parse_coordinate("lent_lon")} AS lon,
            {parse_coordinate("latitude")} AS own_lat, {parse_coordinate("longitude")} AS own_lon
        FROM (
            SELECT *, lag(latitude IGNORE NULLS) OVER earlier AS lent_lat,
                lag(longitude IGNORE NULLS) OVER earlier AS lent_lon
            FROM standard WHERE {partition_key} IS NOT NULL
            WINDOW earlier AS (PARTITION BY {partition_key} ORDER BY layout DESC, row_id))"""


FILL_ERROR = f"""
    WITH {_PREPARATION_CTES},
    loans AS ({_fill_candidates_sql("street", "logradouro")} UNION ALL {_fill_candidates_sql("district", "bairro")})
    SELECT source, count(*) AS n, avg(metres) AS mean_metres,
        avg((metres <= 250)::INTEGER) AS within_250_metres, avg((metres <= 2000)::INTEGER) AS within_2000_metres
    FROM (
        SELECT source, 111195 * sqrt((lat - own_lat) ^ 2 + ((lon - own_lon) * cos(radians(lat))) ^ 2) AS metres
        FROM loans
        WHERE least(lat, own_lat) >= -24.1 AND greatest(lat, own_lat) <= -23.3
            AND least(lon, own_lon) >= -46.9 AND greatest(lon, own_lon) <= -46.3)
    WHERE metres IS NOT NULL GROUP BY source"""

PREPARATION_FUNNEL = f"""
    WITH {_PREPARATION_CTES}, {rules.build_view_ctes("filled")}
    SELECT layout, stacked.ano_estatistica, count(*) AS n_raw, count(geo_valid) AS n_city,
        count(own_latitude || own_longitude) AS n_own,
        count(street_latitude || street_longitude) AS n_after_street,
        count(clean.latitude || clean.longitude) AS n_prepared,
        count(*) FILTER (geo_valid) AS n_geo_valid,
        count(clean.hora_ocorrencia_bo) FILTER (geo_valid) AS n_exact
    FROM stacked LEFT JOIN clean USING (layout, row_id) GROUP BY ALL"""

_NULL_LITERALS = ", ".join(f"'{token}'" for token in NULL_TOKENS)

INCIDENTS_THROUGH_CSV = f"""
    SELECT row_id, {", ".join(f"if({name} IN ({_NULL_LITERALS}), NULL, {name}) AS {name}" for name in PREPARED_COLUMNS)}
    FROM incidents"""

HOURLY_SIGNATURE_OF_REPORTS = f"WITH {_PREPARATION_CTES}, {rules.build_view_ctes('prepared')} {rules.HOURLY_SIGNATURE_SELECT}"

# Covers only the columns of the fill strategy comparison that do not depend on a random forest.
MAPS_AND_BASELINES_BY_FILL = f"""
    WITH {_PREPARATION_CTES}, {rules.build_view_ctes("prepared")},
    sourced AS (
        SELECT *, {_fill_source_sql("latitude")}, {_fill_source_sql("longitude")},
            {rules.cell("lat", 0.0025)} AS cell_y, {rules.cell("lon", 0.0025)} AS cell_x,
            has_exact_hour AND count(category) FILTER (has_exact_hour) OVER (PARTITION BY category) >= 50 AS teaches
        FROM clean WHERE geo_valid),
    fills(fill, sources) AS (
        VALUES ('own', ['own']), ('street', ['own', 'street']), ('district', ['own', 'street', 'district'])),
    admitted AS (SELECT * FROM fills JOIN sourced ON list_has_all(sources, [latitude_source, longitude_source])),
    cells AS (
        SELECT *, n / sum(n) OVER (PARTITION BY fill) AS share,
            row_number() OVER (PARTITION BY fill ORDER BY n DESC, cell_y, cell_x) <= 100 AS is_hot
        FROM (SELECT fill, cell_y, cell_x, count(*) AS n FROM admitted GROUP BY ALL)),
    maps AS (
        SELECT cells.fill, sum(cells.n)::BIGINT AS n_located,
            sum(abs(cells.share - coalesce(own.share, 0))) / 2 AS map_shift,
            count(*) FILTER (cells.is_hot AND own.is_hot) AS hot_kept
        FROM cells LEFT JOIN (FROM cells WHERE fill = 'own') own USING (cell_y, cell_x) GROUP BY ALL),
    trained AS (
        SELECT fill, sum(n)::BIGINT AS n_train, first(category ORDER BY n DESC, category) AS guess
        FROM (SELECT fill, category, count(*) AS n FROM admitted WHERE teaches AND year < 2025 GROUP BY ALL)
        GROUP BY ALL)
    SELECT maps.*, n_train, count(*) AS n_test, avg((category = guess)::INTEGER) AS baseline_accuracy
    FROM maps JOIN trained USING (fill), (SELECT category FROM admitted WHERE fill = 'own' AND teaches AND year >= 2025)
    GROUP BY ALL"""

# Covers only the model refresh columns that do not depend on a random forest.
SIZES_AND_BASELINES_OF_REFRESH = f"""
    WITH {_PREPARATION_CTES},
    history AS (
        SELECT unnest(['current', 'candidate']) AS model, * FROM incidents
        UNION ALL BY NAME SELECT 'candidate' AS model, row_id, {_PREPARED_SELECT_LIST} FROM prepared),
    {rules.build_view_ctes("history")},
    usable AS (SELECT model, category, year FROM clean WHERE geo_valid AND has_exact_hour AND category IS NOT NULL),
    trained AS (
        SELECT model, sum(n)::BIGINT AS n_train, count(*)::INTEGER AS n_classes,
            first(category ORDER BY n DESC, category) AS guess
        FROM (SELECT model, category, count(*) AS n FROM usable WHERE year < 2025 GROUP BY ALL)
        WHERE n >= 50 GROUP BY ALL)
    SELECT model, n_train, n_classes, count(*) AS n_test, avg((category = guess)::INTEGER) AS baseline_accuracy
    FROM trained, (SELECT category FROM usable WHERE model = 'candidate' AND year >= 2025) GROUP BY ALL"""
