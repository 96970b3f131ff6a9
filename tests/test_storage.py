import bz2
import os
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.making import make_edge_case_reports
from wherewhen.operators.cleaning import CLEAN_COLUMNS
from wherewhen.runtime import create_local_dataframe
from wherewhen.settings import NULL_TOKENS, PREPARED_COLUMNS
from wherewhen.sources import clean_store
from wherewhen.sources.clean_store import load_clean_table
from wherewhen.sources.csv_files import read_prepared_csv, write_csv
from wherewhen.sources.tables import write_table


@pytest.mark.parametrize("name", ["table.csv", "table.csv.bz2"])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, name):
    # Synthetic data: random combinations of characters that are problematic in CSV.
    random, fragments = Random(3), [
        *",\"\\\n\r\t #'a0é",
        '""',
        "\r\n",
        "\ufeff",
        "\U0001f6b2",
        " ",
    ]
    texts = [
        "".join(random.choices(fragments, k=random.randint(1, 6))) for _ in range(3000)
    ] + ["NAN", "x" * 50_000]
    rows = [(i, text, random.choice(texts)) for i, text in enumerate(texts)]
    null_token_rows = [(-i, token, None) for i, token in enumerate(NULL_TOKENS, 1)]
    df = create_local_dataframe(
        spark, rows + null_token_rows, "row_id bigint, a string, b string"
    )
    write_csv(df, f"{tmp_path}/{name}", index="row_id")
    reloaded_df = read_prepared_csv(spark, f"{tmp_path}/{name}")
    assert sorted(reloaded_df.collect()) == sorted(
        rows + [(i, None, None) for i, _, _ in null_token_rows]
    )
    assert {part.suffix for part in (tmp_path / name).glob("part-*")} == {
        os.path.splitext(name)[1]
    }


def test_reads_single_csv_file_from_external_tool(spark, tmp_path):
    (tmp_path / "t.csv.bz2").write_bytes(
        bz2.compress(b'Unnamed: 0,BAIRRO\r\n7,"A ""B"""\r\n9,NULL\r\n')
    )
    (tmp_path / "bare.csv").write_text("BAIRRO\n007\n007\n")
    indexed_df, unindexed_df = (
        read_prepared_csv(spark, f"{tmp_path}/{name}")
        for name in ("t.csv.bz2", "bare.csv")
    )
    assert indexed_df.columns == unindexed_df.columns == ["row_id", "bairro"]
    assert indexed_df.collect() == [(7, 'A "B"'), (9, None)]
    assert unindexed_df.collect() == [(0, "007"), (1, "007")]


@pytest.mark.parametrize(
    ("name", "pack"),
    [("big.csv", bytes), ("big.csv.bz2", lambda data: bz2.compress(data, 1))],
)
def test_csv_without_multiline_values_is_split_across_partitions(
    spark, tmp_path, name, pack
):
    session = spark.newSession()
    rows = [(n, f"{Random(n).random()}") for n in range(20_000)]
    session.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    for folder, header in (("indexed", ",value"), ("bare", "line,value")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / name).write_bytes(
            pack("\n".join([header, *(f"{n},{x}" for n, x in rows)]).encode())
        )
    indexed_df, unindexed_df = (
        read_prepared_csv(session, f"{tmp_path}/{subdir}/{name}", True)
        for subdir in ("indexed", "bare")
    )
    assert indexed_df.selectExpr("spark_partition_id()").distinct().count() >= 3
    assert (
        sorted(indexed_df.collect())
        == sorted(unindexed_df.drop("line").collect())
        == rows
    )


def test_write_table_overwrites_only_its_own_output(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/theirs")
    for row_count in (1, 2):
        assert (
            write_table(spark.range(row_count), f"{tmp_path}/ours").count() == row_count
        )
    (tmp_path / "ours" / "notes.txt").write_text("kept by hand")
    for name in ("theirs", "ours"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), f"{tmp_path}/{name}")
    assert (
        spark.read.parquet(f"{tmp_path}/theirs").count() == 3
        and (tmp_path / "ours" / "notes.txt").exists()
    )


@pytest.fixture
def source(tmp_path):
    pq.write_table(
        make_edge_case_reports(PREPARED_COLUMNS, 60, seed=1),
        tmp_path / "prepared.parquet",
    )
    return str(tmp_path / "prepared.parquet")


@pytest.fixture
def store(tmp_path):
    return tmp_path / "store"


def test_csv_and_parquet_sources_produce_same_clean_table(spark, tmp_path, small_dir):
    parquet_path = f"{small_dir}/incidents.parquet"
    write_csv(spark.read.parquet(parquet_path), f"{tmp_path}/t.csv.bz2", index="row_id")
    paths = (parquet_path, f"{tmp_path}/t.csv.bz2")
    parquet_df, csv_df = (
        load_clean_table(spark, path).rows.select("row_id", *CLEAN_COLUMNS)
        for path in paths
    )
    assert sorted(parquet_df.collect()) == sorted(csv_df.collect())


@pytest.mark.parametrize("name", ["none.parquet", "none.csv"])
def test_missing_source_raises(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match=name):
        load_clean_table(spark, f"{tmp_path}/{name}")


def test_error_lists_missing_columns(spark, source):
    pq.write_table(
        pq.read_table(source).drop_columns(["data_ocorrencia_bo", "longitude"]), source
    )
    with pytest.raises(ValueError, match="data_ocorrencia_bo, longitude"):
        load_clean_table(spark, source)


def test_store_is_reused_until_source_is_modified(spark, source, store):
    uncached = load_clean_table(spark, source)
    assert not uncached.reused and not store.exists()
    assert not load_clean_table(spark, source, str(store)).reused
    cached = load_clean_table(spark, source, str(store))
    assert cached.reused
    assert cached.rows.dtypes == uncached.rows.dtypes and sorted(
        cached.rows.collect()
    ) == sorted(uncached.rows.collect())
    assert not load_clean_table(spark, source, str(store), force=True).reused

    pq.write_table(make_edge_case_reports(PREPARED_COLUMNS, 9, seed=2), source)
    rebuilt = load_clean_table(spark, source, str(store))
    assert not rebuilt.reused and rebuilt.rows.count() == 9


def test_store_is_rebuilt_when_source_file_is_deleted(spark, tmp_path, store):
    (tmp_path / "source").mkdir()
    for row_count in (20, 30):
        pq.write_table(
            make_edge_case_reports(PREPARED_COLUMNS, row_count, seed=row_count),
            tmp_path / "source" / f"{row_count}.parquet",
        )
    load_clean_table(spark, f"{tmp_path}/source", str(store))
    (tmp_path / "source" / "20.parquet").unlink()
    assert load_clean_table(spark, f"{tmp_path}/source", str(store)).rows.count() == 30


@pytest.mark.parametrize(
    "damage", [lambda content: content[:100], lambda content: bytes(len(content))]
)
def test_corrupt_store_is_rebuilt(spark, source, store, damage):
    load_clean_table(spark, source, str(store))
    part_file = max(store.glob("rows/part-*"))
    part_file.write_bytes(damage(part_file.read_bytes()))
    df, reused = load_clean_table(spark, source, str(store))
    assert not reused and df.count() == 60


def test_interrupted_write_invalidates_store(spark, source, store, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    load_clean_table(spark, source, str(store))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(clean_store, "write_table", raise_interrupt)
        load_clean_table(spark, source, str(store), force=True)
    assert not load_clean_table(spark, source, str(store)).reused


def test_returns_rows_when_store_is_unwritable(spark, source, store, caplog):
    store.write_text("a file, where a folder is needed")
    assert load_clean_table(spark, source, str(store)).rows.count() == 60
    assert "Could not store" in caplog.text
