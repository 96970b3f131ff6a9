"""DuckDB SQL fragments for the cleaning rules and views, defined independently of the Spark code."""

NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"

PERIODS = """(VALUES ('madrugada', 1, 'Madrugada (00h–06h)'), ('manha', 2, 'Manhã (06h–12h)'),
    ('tarde', 3, 'Tarde (12h–18h)'), ('noite', 4, 'Noite (18h–24h)')) periods(period, position, label)"""

PERIOD_OF_HOUR = "['madrugada', 'manha', 'tarde', 'noite'][hour // 6 + 1]"
HOUR_ENCODINGS = "hour / 23 AS hour_norm, sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos"
IN_FOCUS = "(lat BETWEEN -23.575 AND -23.553 AND lon BETWEEN -46.668 AND -46.640)"


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or yields null if it is invalid."""
    cast_expr = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def normalize_text_sql(expr: str) -> str:
    """Return SQL that strips accents from a string and converts it to uppercase.

    DuckDB has no NFKD normalization, so the compatibility characters found in the reports are replaced explicitly.
    """
    return f"upper(strip_accents(replace(translate({expr}, 'ºª' || chr(160), 'oa '), 'ﬁ', 'fi')))"


def category(expr: str) -> str:
    """Return SQL that normalizes dashes to ASCII hyphens and collapses whitespace in a class label."""
    hyphenated_expr = rf"regexp_replace({expr}, '[\x{{2012}}-\x{{2014}}\x{{2212}}\x{{FFFD}}]', '-', 'g')"
    return rf"trim(regexp_replace({hyphenated_expr}, '[\s\pZ\x0B\x85]+', ' ', 'g'))"


def reported_period(expr: str) -> str:
    """Return SQL that parses the period of day from free text."""
    normalized_expr = (
        f"trim(regexp_replace({normalize_text_sql(expr)}, '[^A-Z]+', ' ', 'g'))"
    )
    return f"""CASE regexp_extract({normalized_expr}, '^(DE MADRUGADA|PELA MANH|A TARDE|A NOITE|EM HORA INCERTA)')
        WHEN 'DE MADRUGADA' THEN 'madrugada' WHEN 'PELA MANH' THEN 'manha' WHEN 'A TARDE' THEN 'tarde'
        WHEN 'A NOITE' THEN 'noite' WHEN 'EM HORA INCERTA' THEN 'indeterminado' END"""


def cell(coordinate: str, cell_size: float) -> str:
    """Return SQL that rounds a coordinate in degrees to the nearest grid index."""
    return f"try_cast(round_even({coordinate} / {cell_size}::DOUBLE, 0) AS BIGINT)"


def build_view_ctes(prepared_table: str) -> str:
    """Build the `clean`, `geo`, `exact`, `supervised` and `exploratory` CTEs over a prepared table."""
    return rf"""
    parsed AS (
        SELECT *, {number("replace(latitude, ',', '.')")} AS lat, {number("replace(longitude, ',', '.')")} AS lon,
            CASE WHEN regexp_full_match(hora_ocorrencia_bo, '\d\d?:\d\d?:\d\d?')
                THEN try_cast(string_split(hora_ocorrencia_bo, ':') AS INTEGER[]) END AS parts,
            CASE WHEN regexp_full_match(data_ocorrencia_bo, '\d\d\d\d-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                THEN try_strptime(data_ocorrencia_bo, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END AS moment
        FROM {prepared_table}),
    clean AS (
        SELECT *, coalesce(lat BETWEEN -24.1 AND -23.3 AND lon BETWEEN -46.9 AND -46.3, false) AS geo_valid,
            coalesce(parts[1] < 24 AND parts[2] < 60 AND parts[3] < 60, false) AS has_exact_hour,
            CASE WHEN has_exact_hour THEN parts[1] END AS hour, CASE WHEN has_exact_hour THEN parts[2] END AS minute,
            {reported_period("descr_periodo")} AS reported_period, {category("natureza_apurada")} AS category,
            CASE WHEN year(moment) BETWEEN 1678 AND 2261 THEN moment END AS occurred_at,
            year(occurred_at)::INTEGER AS year, bairro AS district
        FROM parsed),
    geo AS (SELECT row_id, lat, lon, category, district FROM clean WHERE geo_valid),
    exact AS (
        SELECT row_id, lat, lon, hour, minute, {HOUR_ENCODINGS}, {PERIOD_OF_HOUR} AS period,
            category, year, occurred_at, district
        FROM clean WHERE geo_valid AND has_exact_hour),
    supervised AS (SELECT * FROM exact QUALIFY count(category) OVER (PARTITION BY category) >= 50),
    exploratory AS (
        SELECT row_id, lat, lon, hour, {HOUR_ENCODINGS}, {PERIOD_OF_HOUR} AS period,
            category, NOT has_exact_hour AS hour_imputed, district
        FROM (
            SELECT * REPLACE (coalesce(hour, CASE reported_period
                WHEN 'madrugada' THEN 3 WHEN 'manha' THEN 9 WHEN 'tarde' THEN 15 WHEN 'noite' THEN 21 END) AS hour)
            FROM clean)
        WHERE geo_valid AND hour IS NOT NULL)"""


def ranked_classes(table: str) -> str:
    """Return a subquery that lists each class in `table` with its row count (`total`) and `class_rank`."""
    return f"""(SELECT category, count(*) AS total,
        (row_number() OVER (ORDER BY count(*) DESC, category))::INTEGER AS class_rank
        FROM {table} WHERE category IS NOT NULL GROUP BY category)"""


VIEW_CTES = build_view_ctes("incidents")

HOURLY_SIGNATURE_SELECT = f"""
    SELECT category, hour, class_rank, count(row_id) AS n, count(row_id) / total AS share
    FROM (SELECT *, unnest(range(24))::INTEGER AS hour FROM {ranked_classes("exact")} WHERE class_rank <= 12)
    LEFT JOIN exact USING (category, hour)
    GROUP BY category, hour, class_rank, total"""

REQUEST_CTES = rf"""
    asked AS (
        SELECT DISTINCT *, trunc(CASE WHEN regexp_matches(horario, '^ *[+-]?\d+ *:')
            THEN {number("split_part(horario, ':', 1)")} ELSE {number("horario")} END) AS whole
        FROM menu_requests),
    requests AS (
        SELECT request_id, received_at, latitude AS lat, longitude AS lon,
            CASE WHEN whole BETWEEN 0 AND 23 THEN try_cast(whole AS INTEGER) END AS hour,
            CASE WHEN hour IS NULL THEN 'bad_hour' WHEN isfinite(lat) AND isfinite(lon) THEN 'ok'
                ELSE 'bad_position' END AS status,
            {HOUR_ENCODINGS}, {PERIOD_OF_HOUR} AS period
        FROM asked)"""
