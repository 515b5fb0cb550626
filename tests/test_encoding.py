"""Sparse encoding of text columns with many values."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from fleetcast.operators.encoding import as_vectors, fit_vocabulary, sparse_features


def test_hundred_thousand_values_and_unseen_ones(spark, tmp_folder):
    train = spark.range(100_000).select(F.format_string("part-%06d", "id").alias("part"), F.lit("x").alias("kind"), F.lit(2.0).alias("n"))
    fit_vocabulary(train, ["kind", "part"], tmp_folder + "/fitted")
    rows = spark.createDataFrame([(1, "part-000007", "x", 0.0), (2, "part-099999", None, 3.0), (3, "new", "new", None), (4, None, "part-000007", 1.0)],
                                 "id int, part string, kind string, n double")
    found = {r["id"]: r["features"] for r in sparse_features(rows, ["kind", "part"], tmp_folder + "/fitted", ["n"]).collect()}
    assert {f["size"] for f in found.values()} == {100_002}
    assert [(found[i]["indices"], found[i]["values"]) for i in (1, 2, 3, 4)] == [
        ([1, 9], [1.0, 1.0]), ([0, 100_001], [3.0, 1.0]), ([], []), ([0], [1.0])]


def test_stored_features_train_a_model(spark, tmp_folder):
    rows = spark.range(400).select("id", F.format_string("m%03d", F.col("id") % 40).alias("machine"),
                                   (F.col("id") % 40 < 10).cast("double").alias("label"))
    fit_vocabulary(rows, ["machine"], tmp_folder + "/fitted")
    sparse_features(rows, ["machine"], tmp_folder + "/fitted").write.parquet(tmp_folder + "/rows")
    vectors = as_vectors(spark, tmp_folder + "/rows")
    assert vectors.where("id = 3").first()["features"] == Vectors.sparse(40, [3], [1.0])
    scored = LogisticRegression(maxIter=20).fit(vectors).transform(vectors)
    assert scored.where("prediction != label").count() == 0


def test_no_rows(spark, tmp_folder):
    rows = spark.createDataFrame([], "part string")
    fit_vocabulary(rows, ["part"], tmp_folder + "/fitted")
    assert sparse_features(rows, ["part"], tmp_folder + "/fitted").count() == 0
