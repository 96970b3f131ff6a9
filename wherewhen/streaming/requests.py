"""Streaming jobs that score and count menu requests.

Redelivered requests are deduplicated however late they arrive, so the state store retains every request ID,
partitioned evenly by ID. RocksDB keeps this state off-heap, unless the session configures another provider.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wherewhen.models.frequency import FrequencyModels
from wherewhen.models.menus import frequency_menus, build_menus
from wherewhen.operators.requests import (
    accepted_requests,
    validate_requests,
    rejected,
    with_features,
)
from wherewhen.runtime import cached
from wherewhen.sources.model_store import load_classifier
from wherewhen.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    AppendTable,
    Trigger,
    start,
    state_on_disk,
)

OFFER_KEYS = ("hour_start", "status", "first_class")

# Avoid `date_trunc`: it converts through the session time zone, where a wall-clock hour may not exist (DST gap).
HOUR_START_EXPR = "make_timestamp_ntz(year(received_at), month(received_at), day(received_at), hour(received_at), 0, 0)"


def start_request_scoring_stream(
    requests_df: DataFrame,
    models_dir: str,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Score a stream of requests and write their menus and rejections. The saved classifier is loaded once."""
    classifier = load_classifier(requests_df.sparkSession, models_dir)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as validated_df:
            get_menu_table(output_dir).append(
                build_menus(
                    classifier.score(accepted_requests(validated_df)),
                    classifier.classes,
                ),
                batch_id,
            )
            get_rejection_table(output_dir).append(rejected(validated_df), batch_id)

    with state_on_disk(requests_df.sparkSession):
        return start(
            validate_requests(requests_df).writeStream.foreachBatch(score_batch),
            output_dir,
            trigger,
        )


def get_menu_table(output_dir: str) -> AppendTable:
    """Return the table of menus written by `start_request_scoring_stream`."""
    menu_fields = "hour int, first_class string, second_class string, menu string"
    return AppendTable(
        f"{output_dir}/answers",
        f"request_id bigint, received_at timestamp_ntz, {menu_fields}",
    )


def get_rejection_table(output_dir: str) -> AppendTable:
    """Return the table of requests rejected by `start_request_scoring_stream`, with the reason in `status`."""
    rejection_fields = "latitude double, longitude double, hour int, status string"
    return AppendTable(
        f"{output_dir}/rejections",
        f"request_id bigint, received_at timestamp_ntz, {rejection_fields}",
    )


def start_offer_count_stream(
    requests_df: DataFrame,
    models: FrequencyModels,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Count a stream of requests by arrival hour, status and the menu's top-ranked class."""
    offers_df = frequency_menus(
        with_features(validate_requests(requests_df)), models
    ).selectExpr(
        f"{HOUR_START_EXPR} AS hour_start",
        "status",
        "IF(status = 'ok', first_class, NULL) AS first_class",
    )
    counts_df = offers_df.groupBy(*OFFER_KEYS).agg(F.expr("count(*) AS n"))
    upsert = get_offer_count_table(output_dir).append
    with state_on_disk(requests_df.sparkSession):
        return start(
            counts_df.writeStream.outputMode("update").foreachBatch(upsert),
            output_dir,
            trigger,
        )


def get_offer_count_table(output_dir: str) -> AppendTable:
    """Return the table of counts written by `start_offer_count_stream`."""
    schema = "hour_start timestamp_ntz, status string, first_class string, n bigint"
    return AppendTable(f"{output_dir}/offers", schema, OFFER_KEYS)
