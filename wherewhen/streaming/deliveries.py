"""Incrementally append report deliveries to the prepared table without reprocessing history.

The only state needed to prepare a new delivery is the last known coordinates of each street and
district. The result matches a single batch run over all reports, however they are split into deliveries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wherewhen.operators.fill import (
    DISTRICT,
    KNOWN_SCHEMA,
    STREET,
    fill_coordinates,
    last_known_coordinates,
)
from wherewhen.operators.ordering import number_rows
from wherewhen.operators.preparation import (
    LAYOUT_KEY,
    drop_missing_coordinates,
    select_city,
    union_layouts,
    standardize,
)
from wherewhen.runtime import create_local_dataframe, pin
from wherewhen.settings import CITY_CODE, PREPARED_COLUMNS
from wherewhen.sources.tables import LAYOUT_SCHEMAS
from wherewhen.streaming.sinks import (
    UNLIMITED_FILE_AGE,
    AVAILABLE_NOW_TRIGGER,
    AppendTable,
    Trigger,
    start,
)

PREPARED_REPORTS_SCHEMA = "layout string, row_id bigint, " + ", ".join(
    f"{name} {'bigint' if name == 'numero_logradouro' else 'string'}"
    for name in PREPARED_COLUMNS
)

LEDGER_SCHEMA = "number bigint, layout string, last_id bigint"
NOTIFICATION_SCHEMA = "number bigint, layout string, path string"
NOTIFICATIONS_PER_BATCH = 10_000


class IncrementalPreparation:
    """Maintains a prepared table in `folder`. Deliveries must arrive ordered by layout and `row_id`."""

    def __init__(self, folder: str, code: int = CITY_CODE):
        self._folder, self._code = folder, code
        self._prepared = AppendTable(f"{folder}/prepared", PREPARED_REPORTS_SCHEMA)
        self._seen = AppendTable(f"{folder}/seen_ids", "layout string, row_id bigint")
        self._known = AppendTable(
            f"{folder}/known_coordinates", KNOWN_SCHEMA, keys=(STREET, DISTRICT)
        )
        self._ledger = AppendTable(
            f"{folder}/deliveries", LEDGER_SCHEMA, keys=("layout",)
        )

    def follow(
        self,
        spark: SparkSession,
        notifications_dir: str,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start a stream that ingests a delivery for each notification in `notifications_dir`.

        A delivery is a Parquet table with any number of files. Once it is complete, the producer writes
        a JSON notification with its sequence `number`, `layout` and `path`.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for _, layout, path in sorted(batch_df.collect()):
                self.add(
                    spark.read.schema(LAYOUT_SCHEMAS[layout]).parquet(path), layout
                )

        reader = spark.readStream.schema(NOTIFICATION_SCHEMA).options(
            multiLine=True, mode="FAILFAST", maxFileAge=UNLIMITED_FILE_AGE
        )
        notifications_df = reader.option(
            "maxFilesPerTrigger", NOTIFICATIONS_PER_BATCH
        ).json(notifications_dir)
        return start(
            notifications_df.writeStream.foreachBatch(process_batch),
            self._folder,
            trigger,
        )

    def add(self, delivery_df: DataFrame, layout: str) -> None:
        """Prepare and append one delivery.

        Previously ingested rows are skipped, so replaying a delivery is idempotent. Any other out-of-order
        row raises ValueError, since it could change rows that have already been written.
        A delivery is committed by its ledger entry, which is written last.
        """
        spark = delivery_df.sparkSession
        last_batch_id, high_water_marks = self._progress(spark)
        batch_id = last_batch_id + 1
        known_coordinates_df = self._known.read(spark, last_batch_id)
        is_new = F.lit(layout not in high_water_marks)
        if list(high_water_marks)[-1:] == [layout]:
            is_new = F.col("row_id") > high_water_marks[layout]
        max_new_id, old_row_count = delivery_df.agg(
            F.max(F.when(is_new, F.col("row_id"))), F.count_if(~is_new)
        ).first()
        if old_row_count:
            seen_ids_df = self._seen.read(spark, last_batch_id).filter(
                F.col("layout") == layout
            )
            if (
                late_row := delivery_df.filter(~is_new)
                .select("row_id")
                .join(seen_ids_df, "row_id", "left_anti")
                .first()
            ):
                raise ValueError(
                    f"Row {late_row.row_id} of layout {layout} is out of order: later rows are prepared"
                )
        if max_new_id is None:
            return

        new_rows_df = union_layouts({layout: delivery_df.filter(is_new)})
        city_df = select_city(new_rows_df, LAYOUT_KEY, self._code)
        filled_df = pin(
            fill_coordinates(
                number_rows(standardize(city_df), "row_id"), known_coordinates_df
            )
        )
        self._prepared.append(drop_missing_coordinates(filled_df), batch_id)
        self._seen.append(new_rows_df, batch_id)
        self._known.append(last_known_coordinates(filled_df), batch_id)
        self._ledger.append(
            create_local_dataframe(
                spark, [(batch_id, layout, max_new_id)], LEDGER_SCHEMA
            ),
            batch_id,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the prepared rows of all committed deliveries."""
        return self._prepared.read(spark, self._progress(spark)[0])

    def _progress(self, spark: SparkSession) -> tuple[int, dict[str, int]]:
        """Return the last committed batch ID (-1 if none) and the highest `row_id` per layout, in arrival order."""
        entries = sorted(self._ledger.read(spark).collect())
        return entries[-1].number if entries else -1, {
            entry.layout: entry.last_id for entry in entries
        }
