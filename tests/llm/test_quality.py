"""The quality model on held-out ratings."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from sightings.llm import quality


def test_selects_held_out_documents_by_grade(spark):
    documents = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet").select("doc_id", "text")
    ratings = quality.graded(spark.read.parquet(data_dir("sf0.1") + "/labels.parquet"))
    held_out = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    chosen = quality.select_documents(documents, ratings.where(~held_out)).select("doc_id", F.lit(1).alias("kept"))
    shares = ratings.where(held_out).join(chosen, "doc_id", "left").groupBy("grade").agg(F.avg(F.coalesce("kept", F.lit(0))))
    kept = dict(tuple(r) for r in shares.collect())
    assert kept[2] > 0.97
    assert kept[0] < 0.05
    assert kept[1] < 0.35


def test_odd_documents_and_missing_ratings(spark):
    documents = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (2, "text", "z")], "doc_id long, text string, quality string")
    ratings = spark.createDataFrame([(1, 0), (2, 2)], "doc_id long, grade int")
    assert quality.select_documents(documents, ratings.limit(0)).count() == 3
    assert quality.select_documents(documents, ratings).count() <= 3
    assert quality.select_documents(documents.limit(0), ratings).count() == 0


def test_scores_follow_from_the_chance_of_each_grade():
    weights, cuts = np.random.default_rng(6).normal(0, 0.5, quality.FEATURES), np.array([-0.4, 0.9])
    model = quality.OrdinalModel(weights, cuts)
    up_to = lambda cut, latent: 1 / (1 + math.exp(latent - cut))
    for raw in (None, b"", b"One two, TWO three 44.", "é ".encode() * 500):
        latent = sum(weights[quality.slot(feature)] for feature in quality.text_features(raw))
        chances = np.diff([0, *[up_to(cut, latent) for cut in cuts], 1])
        found = model.score(raw)
        assert found["expected_grade"] == pytest.approx(chances @ [0, 1, 2])
        assert found["top_probability"] == pytest.approx(chances[2])


def test_fit_ranks_words_by_the_grades_they_occur_in():
    # Three words, each in 60 documents of one grade, and a fourth in every document.
    grades = np.repeat([0, 1, 2], 60)
    rows = np.repeat(np.arange(180), 2)
    slots = np.stack([grades + 10, np.full(180, 99)], axis=1).ravel()
    model = quality.fit(slots, rows, grades)
    poor, fair, good = model.weights[[10, 11, 12]]
    assert poor < fair < good
    assert model.thresholds[0] < model.thresholds[1]
    chosen = [int(np.searchsorted(model.thresholds, weight + model.weights[99])) for weight in (poor, fair, good)]
    assert chosen == [0, 1, 2]
