"""Default settings for the city, its report layouts and the phone menu."""

from typing import NamedTuple


class BoundingBox(NamedTuple):
    """A latitude/longitude bounding box in degrees, with inclusive bounds."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


class Period(NamedTuple):
    """A six-hour period of the day."""

    name: str
    label: str
    midpoint: int


SEED = 42

# First year of the test set for models trained on the ingested reports.
RECENT_YEAR = 2025

# The city's municipality code, its bounding box, and the bounding box around its busiest avenue.
CITY_CODE = 3550308
CITY_BOX = BoundingBox(-24.10, -23.30, -46.90, -46.30)
FOCUS_BOX = BoundingBox(-23.575, -23.553, -46.668, -46.640)

# Feature columns for all clustering and classification models. The incident class is never a feature.
PLACE_FEATURES = ("lat", "lon")
TIME_FEATURES = ("hour_sin", "hour_cos")
FEATURES = PLACE_FEATURES + TIME_FEATURES

# Periods of the day starting at midnight, each with the midpoint used to impute a missing hour.
PERIODS = (
    Period("madrugada", "Madrugada (00h–06h)", 3),
    Period("manha", "Manhã (06h–12h)", 9),
    Period("tarde", "Tarde (12h–18h)", 15),
    Period("noite", "Noite (18h–24h)", 21),
)

# Maps the prefix of a free-text period description to the period name.
PERIOD_PREFIXES = {
    "DE MADRUGADA": "madrugada",
    "PELA MANH": "manha",
    "A TARDE": "tarde",
    "A NOITE": "noite",
    "EM HORA INCERTA": "indeterminado",
}

# Spoken phone menu labels for the best-known classes.
SPOKEN_LABELS = {
    "ROUBO - OUTROS": "Roubo",
    "FURTO - OUTROS": "Furto",
    "FURTO DE VEICULO": "Furto de veículo",
    "ROUBO DE VEICULO": "Roubo de veículo",
    "ROUBO DE CARGA": "Roubo de carga",
    "TRAFICO DE ENTORPECENTES": "Tráfico de drogas",
    "LESAO CORPORAL DOLOSA": "Agressão / lesão corporal",
    "LESAO CORPORAL CULPOSA POR ACIDENTE DE TRANSITO": "Acidente de trânsito com vítima",
}

# The opening prompts and final option of every menu.
MENU_OPENING = ("Central de emergência.", "Escolha o motivo da chamada:")
ATTENDANT_OPTION = "Falar com atendente"

# The data publisher's sentinel for a missing value.
MISSING_MARKER = "NUL,L"

# Cell values treated as null in spreadsheets and CSV files (case-sensitive).
NULL_TOKENS = (
    "",
    "NULL",
    "null",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The union of the columns in all published layouts.
REPORT_COLUMNS = (
    "nome_departamento",
    "nome_seccional",
    "nome_delegacia",
    "nome_municipio",
    "cidade",
    "num_bo",
    "ano_bo",
    "data_registro",
    "data_comunicacao_bo",
    "data_ocorrencia_bo",
    "hora_ocorrencia_bo",
    "desc_periodo",
    "descr_periodo",
    "descr_tipolocal",
    "descr_subtipolocal",
    "bairro",
    "logradouro",
    "numero_logradouro",
    "latitude",
    "longitude",
    "nome_delegacia_circunscricao",
    "nome_departamento_circunscricao",
    "nome_seccional_circunscricao",
    "nome_municipio_circunscricao",
    "rubrica",
    "descr_conduta",
    "natureza_apurada",
    "mes_estatistica",
    "ano_estatistica",
    "cmd",
    "btl",
    "cia",
    "cod_ibge",
)

# Maps each published layout (schema version), oldest first, to its missing columns.
LAYOUTS = {
    "old": ("nome_municipio", "data_registro", "desc_periodo", "descr_tipolocal"),
    "new": ("cidade", "data_comunicacao_bo", "descr_periodo"),
}

# Columns of the prepared table, the input to all analyses.
PREPARED_COLUMNS = (
    "data_ocorrencia_bo",
    "hora_ocorrencia_bo",
    "descr_tipolocal",
    "descr_subtipolocal",
    "bairro",
    "logradouro",
    "numero_logradouro",
    "latitude",
    "longitude",
    "descr_conduta",
    "natureza_apurada",
    "cmd",
    "btl",
    "cia",
    "descr_periodo",
)
