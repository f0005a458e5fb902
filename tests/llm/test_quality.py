import numpy as np
import pytest

from newsloom.llm import queries
from newsloom.llm.label_model import LabelModel
from newsloom.llm.quality import train_quality_model
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    corpus,
    edge_case_documents,
    generate_text,
)
from tests.support import read_exported_rows, rows, collect_tuples


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(2)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    accuracy_on_bad = np.array([0.6, 0.9, 0.75, 0.85, 0.5])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def label_accuracy(scored_df, data_dir):
    predictions = dict(collect_tuples(scored_df, "doc_id", "keep"))
    labels = [
        row
        for row in read_exported_rows(data_dir, "labels")
        if row["doc_id"] in predictions
    ]
    return np.mean(
        [predictions[row["doc_id"]] == bool(row["quality"]) for row in labels]
    )


def test_model_trained_on_bounded_sample_classifies_held_out_documents(spark, data_dir):
    docs_df = queries.read_corpus(spark, data_dir)
    model = train_quality_model(docs_df.filter("doc_id % 2 = 0"), training_texts=300)
    assert (
        label_accuracy(model.score(docs_df.filter("doc_id % 2 = 1")), data_dir) >= 0.97
    )
    assert model.probability(b"Brief.") > 0.5


def test_query_accuracy_against_unseen_labels(spark, data_dir):
    assert (
        label_accuracy(queries.run_quality_scoring(spark, data_dir), data_dir) >= 0.98
    )


def test_drops_only_null_and_blank_texts_from_clean_corpus(spark):
    docs = edge_case_documents() + [(n, generate_text(n)) for n in range(40)]
    docs_df = corpus(spark, docs, [*CONFLICTING_COLUMNS, "keep"])
    model = train_quality_model(docs_df)
    non_blank = [(doc_id, text) for doc_id, text in docs if text and text.strip()]
    assert collect_tuples(model.filter(docs_df)) == collect_tuples(
        corpus(spark, non_blank, [*CONFLICTING_COLUMNS, "keep"])
    )
    assert (
        collect_tuples(model.score(docs_df).filter("NOT keep"), "quality")
        == [(0.0,)] * 4
    )


@pytest.mark.parametrize("given", [[], [(1, "too short to judge")]])
def test_score_defaults_to_one_half_without_votes(spark, given):
    docs_df = corpus(spark, given)
    scored = rows(train_quality_model(docs_df).score(docs_df))
    assert [(row["quality"], row["keep"]) for row in scored] == [(0.5, True)] * len(
        given
    )
