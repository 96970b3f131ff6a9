import numpy as np
import pytest
from pyspark.sql import functions as F

from wherewhen.llm.vector_codes import (
    Codebooks,
    decode_vector,
    encode_vector,
    fit_codebooks,
)
from wherewhen.llm.vector_models import (
    load_codebooks,
    load_whitening,
    save_codebooks,
    save_whitening,
)
from wherewhen.llm.vectors import Vectors, quantize
from wherewhen.llm.whitening import Whitening, fit_whitening, unwhiten, whitened
from wherewhen.runtime import create_local_dataframe


def test_saved_codes_and_models_reconstruct_embeddings(spark, tmp_path):
    # The synthetic embeddings lie in a 2D subspace of their six dimensions, so keeping two components is lossless.
    rng = np.random.default_rng(2)
    vectors = 3 + rng.uniform(-1, 1, (900, 2)) @ rng.normal(size=(2, 6))
    df = create_local_dataframe(
        spark,
        enumerate([*vectors.tolist(), None]),
        "vec_id int, embedding array<double>",
    )
    model = fit_whitening(Vectors.of(df, F.col("embedding")), 2)
    df = df.withColumn("white", quantize(whitened(F.col("embedding"), model), 1024))
    codebooks = fit_codebooks(df, F.col("white"), F.col("vec_id"), parts=2, rounds=1)
    df.select(
        "vec_id", encode_vector(F.col("white"), codebooks).code.alias("code")
    ).write.parquet(f"{tmp_path}/codes")
    save_whitening(spark, model, f"{tmp_path}/whitening.json")
    save_codebooks(spark, codebooks, f"{tmp_path}/codebooks.json")

    loaded_model = load_whitening(spark, f"{tmp_path}/whitening.json")
    loaded_codebooks = load_codebooks(spark, f"{tmp_path}/codebooks.json")
    assert all(map(np.array_equal, loaded_model, model)) and np.array_equal(
        loaded_codebooks.entries, codebooks.entries
    )
    coordinates = F.transform(
        decode_vector(F.col("code"), loaded_codebooks),
        lambda quantized: quantized / 1024,
    )
    decoded_df = spark.read.parquet(f"{tmp_path}/codes").select(
        "vec_id", unwhiten(coordinates, loaded_model)
    )
    *reconstructed, null_vector = (vector for _, vector in sorted(decoded_df.collect()))
    assert null_vector is None
    assert np.square(reconstructed - vectors).mean() < 1e-3 * vectors.var(axis=0).mean()


def test_empty_models_keep_their_shapes_after_round_trip(spark, tmp_path):
    save_whitening(
        spark,
        Whitening(np.ones(3), np.empty((0, 3)), np.empty(0), 0.0),
        f"{tmp_path}/flat.json",
    )
    empty_model = load_whitening(spark, f"{tmp_path}/flat.json")
    assert spark.range(1).select(
        unwhiten(F.array().cast("array<double>"), empty_model)
    ).first()[0] == [1, 1, 1]
    save_codebooks(
        spark, Codebooks.of(np.empty((4, 0, 0), np.int64)), f"{tmp_path}/empty.json"
    )
    assert load_codebooks(spark, f"{tmp_path}/empty.json").entries.shape == (4, 0, 0)


def test_missing_file_overwrite_and_wrong_model_type_raise(spark, tmp_path):
    codebooks = Codebooks.of(np.arange(8).reshape(2, 2, 2))
    path = f"{tmp_path}/books.json"
    with pytest.raises(FileNotFoundError, match="no codebooks"):
        load_codebooks(spark, path)
    save_codebooks(spark, codebooks, path)
    with pytest.raises(FileExistsError):
        save_codebooks(spark, codebooks, path)
    with pytest.raises(FileNotFoundError, match="no whitening"):
        load_whitening(spark, path)
