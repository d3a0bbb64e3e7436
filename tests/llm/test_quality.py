import os

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.quality import good_documents, quality_score, statistics, train, train_on_labels


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > .5) ^ (x[:, 1] > .3)).astype(float)
    trees = train(x[:3000], y[:3000])
    assert ((trees.scores(x[3000:]) >= .5) == y[3000:]).mean() > .97


def test_one_label_or_none_gives_a_constant():
    assert set(train(np.ones((5, 3)), np.ones(5)).scores(np.zeros((2, 3)))) == {6 / 7}
    assert train(np.empty((0, 3)), np.empty(0)).scores(np.zeros((1, 3))).tolist() == [.5]


def test_held_out_documents_are_judged_as_labelled(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    trees = train_on_labels(docs, labels)
    rows = (docs.select("doc_id", quality_score(trees, "text").alias("score")).join(labels, "doc_id")
            .filter(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).collect())
    assert len(rows) > 100 and np.mean([(r.score >= .5) == (r.quality == 1) for r in rows]) > .97


def test_odd_rows_are_scored(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (2, "", 1), (None, "a b", 1), (5, "\n", 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 1), (2, 0), (99, 1)], "doc_id long, quality int")
    assert len(statistics(None)) == len(statistics("a\nb"))
    kept = good_documents(docs, labels, threshold=0.0)
    assert kept.columns == docs.columns and kept.count() == 5
    assert good_documents(docs.limit(0), labels.limit(0)).count() == 0
