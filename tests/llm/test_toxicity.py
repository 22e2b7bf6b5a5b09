"""Tests for the toxicity model on held-out texts. The insults and target groups are fictional."""

from random import Random

import pytest
from pyspark.sql.functions import avg

from optledger.llm.jobs import toxicity_scores
from optledger.llm.toxicity import TrainingConfig, fit_toxicity
from optledger.model import LONG, shape
from optledger.operators.frames import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.samples import values

LABEL_SCHEMA = shape(doc_id=LONG, toxic=LONG)


def test_learns_nonlinear_word_interactions(spark):
    """Each word is equally common in toxic and non-toxic texts because it insults only one of the two groups."""
    rng = Random(0)
    toxic_pairs = {("soggy", "elves"), ("dusty", "gnomes")}
    pairs = [
        (rng.choice(["soggy", "dusty"]), rng.choice(["elves", "gnomes"]))
        for _ in range(1200)
    ]
    documents_df = make_corpus(
        spark,
        [
            (i, f"{word} {generate_text(i, 15)} {group}")
            for i, (word, group) in enumerate(pairs)
        ],
    )
    labels_df = create_small_df(
        spark,
        [(i, int(pair in toxic_pairs)) for i, pair in enumerate(pairs[:900])],
        LABEL_SCHEMA,
    )
    scores = (
        fit_toxicity(documents_df, labels_df)
        .score(documents_df.filter("doc_id >= 900"))
        .collect()
    )
    assert (
        sum((score > 0.5) == (pairs[doc_id] in toxic_pairs) for doc_id, score in scores)
        >= 0.97 * 300
    )


def test_classifies_held_out_documents_accurately(spark, data_root):
    location = str(data_root / "sf0.1")
    labels_df = spark.read.parquet(f"{location}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, location).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.02


def test_scores_every_row_with_edge_case_documents_and_labels(spark, odd):
    labels = [
        (1, 1),
        (5, 1),
        (5, 0),
        (6, 1),
        (7, 0),
        (None, 1),
        (8, None),
        (11, 0),
        (404, 1),
    ]
    scores_df = fit_toxicity(
        odd, create_small_df(spark, labels, LABEL_SCHEMA), TrainingConfig(max_rows=5)
    ).score(odd)
    assert values(scores_df, "doc_id") == values(odd, "doc_id")
    assert all(0 <= score <= 1 for score in values(scores_df, "score"))


def test_scores_are_low_without_training_labels(spark, odd, nothing):
    model = fit_toxicity(nothing, create_small_df(spark, [], LABEL_SCHEMA))
    assert values(model.score(odd), "score") == pytest.approx(
        [0.1] * len(EDGE_CASE_ROWS)
    )
    assert model.score(nothing).count() == 0
