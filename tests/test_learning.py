"""Tests that the trained models outperform simple baselines on held-out articles."""

import re
from collections import Counter, defaultdict
from math import log
from random import Random
from statistics import mean

import pytest

from newsloom import schemas
from newsloom.learning import importance, keywords, topics
from newsloom.learning.examples import split_examples
from newsloom.learning.labels import classify, learn_label, train
from newsloom.operators import skew
from newsloom.queries import learning
from newsloom.sources.tables import create_local_df
from tests.support import (
    START,
    at,
    enrichment,
    read_exported_rows,
    rows,
    run_sql,
    collect_tuples,
)


@pytest.fixture(scope="module")
def labels(data_dir):
    """Return the exported enrichments by split and article ID; backlog articles map to None."""
    enrichments_by_id = {
        row["article_id"]: row for row in read_exported_rows(data_dir, "ai_results")
    }
    splits = {"train": {}, "test": {}, "backlog": {}}
    for article_id in run_sql(data_dir, "arrivals")["article_id"].to_pylist():
        row = enrichments_by_id.get(article_id)
        before_cutoff = row and row["processed_at"] < learning.TEST_CUTOFF
        splits["train" if before_cutoff else "test" if row else "backlog"][
            article_id
        ] = row
    return splits


def get_held_out_rows(predictions, labels):
    """Assert that predictions cover exactly the test and backlog splits; return the test rows."""
    assert sorted(
        (row["article_id"], row["split_name"]) for row in predictions
    ) == sorted(
        (article_id, split)
        for split in ("test", "backlog")
        for article_id in labels[split]
    )
    return [row for row in predictions if row["split_name"] == "test"]


@pytest.mark.parametrize("label", ["category", "sentiment"])
def test_classifiers_beat_majority_class_baseline(spark, data_dir, labels, label):
    predictions = rows(getattr(learning, f"learn_{label}")(spark, data_dir))
    class_counts = Counter(row[label] for row in labels["train"].values())
    assert {row["predicted"] for row in predictions} <= set(class_counts)
    test_rows = get_held_out_rows(predictions, labels)
    baseline_accuracy = mean(
        row["actual"] == class_counts.most_common(1)[0][0] for row in test_rows
    )
    assert (
        mean(row["actual"] == row["predicted"] for row in test_rows)
        >= baseline_accuracy + 0.15
    )


def test_importance_beats_mean_baseline_and_ranks_backlog(spark, data_dir, labels):
    predictions = rows(learning.learn_importance(spark, data_dir))
    assert all(1 <= row["predicted"] <= 10 for row in predictions)
    test_rows = get_held_out_rows(predictions, labels)
    train_mean = mean(row["importance"] for row in labels["train"].values())
    baseline_mae = mean(abs(row["actual"] - train_mean) for row in test_rows)
    assert (
        mean(abs(row["actual"] - row["predicted"]) for row in test_rows)
        <= 0.85 * baseline_mae
    )

    assert {row["queue_pos"] for row in test_rows} == {None}
    queue = [row for row in predictions if row["split_name"] == "backlog"]
    queue.sort(key=lambda row: (-row["predicted"], row["article_id"]))
    assert [row["queue_pos"] for row in queue] == list(range(1, len(queue) + 1))


def test_predicted_keywords_meet_f1_threshold(spark, data_dir, labels):
    predictions = rows(learning.learn_keywords(spark, data_dir))
    true_positives = total = 0
    for row in get_held_out_rows(predictions, labels):
        predicted = set(row["predicted"].split(", ")) - {""}
        expected = {
            k.strip().lower() for k in labels["test"][row["article_id"]]["keywords"]
        } - {""}
        true_positives = true_positives + len(predicted & expected)
        total = total + len(predicted) + len(expected)
    assert 2 * true_positives / total >= 0.35
    assert all(row["predicted"] == row["predicted"].lower() for row in predictions)
    assert all(len(row["predicted"].split(", ")) <= 6 for row in predictions)


def test_topics_are_finer_grained_than_categories_and_meet_purity_threshold(
    spark, data_dir, labels
):
    assignments = rows(learning.learn_topics(spark, data_dir))
    assert len(assignments) == sum(map(len, labels.values()))
    labeled = labels["train"] | labels["test"]
    categories_by_topic = defaultdict(Counter)
    for row in assignments:
        if row["article_id"] in labeled:
            categories_by_topic[row["topic_id"]][
                labeled[row["article_id"]]["category"]
            ] += 1
    assert sum(counts.total() >= 5 for counts in categories_by_topic.values()) > 9
    assert (
        max(counts.total() for counts in categories_by_topic.values())
        < len(labeled) / 5
    )
    purity = sum(max(counts.values()) for counts in categories_by_topic.values()) / len(
        labeled
    )
    assert (
        purity
        >= max(sum(categories_by_topic.values(), Counter()).values()) / len(labeled)
        + 0.15
    )


@pytest.fixture
def odd_articles(spark):
    texts = ["goal match", "vote bill", "a late goal", "a close vote"]
    texts += ["", "灯台 🚨", "echo " * 30, "!? " * 30]
    articles = [
        {"article_id": str(n), "content_clean": text} for n, text in enumerate(texts)
    ]
    return create_local_df(spark, articles, schemas.SILVER)


@pytest.mark.parametrize(
    ("label", "taught", "learn"),
    [
        (
            "category",
            ["sports", "politics"],
            lambda examples, path: learn_label(examples, path, True),
        ),
        ("importance", [2, 9], importance.learn_importance),
        ("keywords", [["goal"], ["vote"]], keywords.learn_keywords),
    ],
)
def test_predicts_edge_case_texts_without_label_leakage(
    spark, odd_articles, tmp_path, label, taught, learn
):
    def fit_and_predict(test_labels, model_dir):
        enrichments = [
            enrichment(str(n), processed_at=at(n - 2), **{label: value})
            for n, value in enumerate(taught + test_labels)
        ]
        enrichments_df = create_local_df(spark, enrichments, schemas.ENRICHMENTS)
        evaluation = learn(
            split_examples(odd_articles, enrichments_df, label, START), str(model_dir)
        )
        return (
            dict(collect_tuples(evaluation.predictions, "article_id", "predicted")),
            evaluation.quality,
        )

    predictions, quality = fit_and_predict(taught, tmp_path / "honest")
    swapped_predictions, swapped_quality = fit_and_predict(
        taught[::-1], tmp_path / "swapped"
    )
    assert predictions == swapped_predictions and quality != swapped_quality
    assert len(predictions) == 6 and None not in predictions.values()
    if label == "keywords":
        assert predictions["4"] == predictions["7"] == ["goal", "vote", "bill"]
        assert predictions["6"] == ["echo", "goal", "vote"]


def test_fewer_articles_than_topics(odd_articles):
    assert len(collect_tuples(topics.learn_topics(odd_articles).dropna())) == 8


def make_examples(spark, label, train_pairs, test_pairs):
    """Build examples from ``(text, value)`` pairs, dating ``test_pairs`` at or after the cutoff."""
    pairs = list(enumerate([*train_pairs, *test_pairs]))
    articles = [{"article_id": str(n), "content_clean": text} for n, (text, _) in pairs]
    enrichments = [
        enrichment(str(n), processed_at=at(n - len(train_pairs)), **{label: value})
        for n, (_, value) in pairs
    ]
    silver_df = create_local_df(spark, articles, schemas.SILVER)
    return split_examples(
        silver_df,
        create_local_df(spark, enrichments, schemas.ENRICHMENTS),
        label,
        START,
    )


def make_filler_text(words):
    return " ".join(f"w{n}" for n in range(words))


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_classifier_handles_many_classes_and_large_vocabulary(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    pairs = [(f"only{n}", f"class {n}") for n in range(60)]
    examples = make_examples(
        spark, "category", pairs + [(make_filler_text(60_000), "wordy")] * 2, pairs
    )
    assert (
        learn_label(examples, str(tmp_path / "model"), count_repeats=True).quality == 1
    )


@pytest.fixture
def shuffled_terms(monkeypatch):
    """Limit broadcasts to 100 rows and count the terms looked up through a shuffle."""
    term_counts = Counter()
    original_lookup = skew.salted_lookup

    def spy_salted_lookup(occurrences, *args):
        term_counts.update(term for (term,) in collect_tuples(occurrences, "term"))
        return original_lookup(occurrences, *args)

    monkeypatch.setattr(skew, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(skew, "salted_lookup", spy_salted_lookup)
    return term_counts


def test_model_too_large_to_broadcast_shuffles_only_rare_terms(
    spark, tmp_path, shuffled_terms
):
    train_pairs = [
        (f"{make_filler_text(10)} " * 5 + f"name{n}", f"class {n % 3}")
        for n in range(90)
    ]
    examples = make_examples(spark, "category", train_pairs, train_pairs)
    assert (
        learn_label(examples, str(tmp_path / "model"), count_repeats=True).quality == 1
    )
    assert shuffled_terms == {f"name{n}": 1 for n in range(90)}


def test_sentiment_prediction_combines_common_and_rare_terms(
    spark, tmp_path, shuffled_terms
):
    train_pairs = [(f"good up{n}", "positive") for n in range(40)]
    train_pairs += [(f"bad down{n}", "negative") for n in range(40)]
    test_pairs = [
        ("good bad bad up1", "positive"),
        ("good good bad down1", "negative"),
        ("good down2 unheard", "positive"),
        ("bad up2 up3 up4 up5 up6 up7", "positive"),
        ("", "negative"),
    ]
    examples = make_examples(spark, "sentiment", train_pairs, test_pairs)
    evaluation = learn_label(examples, str(tmp_path / "model"), count_repeats=False)
    assert evaluation.quality == 1 and evaluation.predictions.count() == len(test_pairs)
    assert set(shuffled_terms) == {
        "down1",
        "down2",
        "unheard",
        *(f"up{n}" for n in range(1, 8)),
    }


def test_large_model_does_not_shuffle_out_of_vocabulary_terms(
    spark, tmp_path, monkeypatch
):
    salted_terms = []
    original_with_salt = skew.with_salt

    def spy_with_salt(occurrences, spread_by):
        salted_terms.extend(term for (term,) in collect_tuples(occurrences, "term"))
        return original_with_salt(occurrences, spread_by)

    monkeypatch.setattr(skew, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(skew, "with_salt", spy_with_salt)
    train_pairs = [(f"up{n}", "positive") for n in range(40)]
    train_pairs += [(f"down{n}", "negative") for n in range(40)]
    test_pairs = [
        (f"up1 {make_filler_text(200)}", "positive"),
        (f"{make_filler_text(200)} down1", "negative"),
    ]
    examples = make_examples(spark, "sentiment", train_pairs, test_pairs)
    assert (
        learn_label(examples, str(tmp_path / "model"), count_repeats=False).quality == 1
    )
    assert salted_terms == ["down1", "up1"]


def test_sentiment_class_scores_share_one_shuffle(
    spark, tmp_path, no_broadcasts, capsys
):
    pairs = [("good", "positive"), ("bad", "negative"), ("plain", "neutral")]
    examples = make_examples(spark, "sentiment", pairs, pairs)
    model_path = str(tmp_path / "model")
    train(examples, model_path, count_repeats=False)
    classify(examples.others, model_path, count_repeats=False).explain()
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", capsys.readouterr().out
    )
    # Expect one shuffle for the scores and one for the passthrough columns.
    assert [re.sub(r"#\d+", "", keys) for keys in shuffles] == [
        "article_id",
        "article_id",
    ]


@pytest.mark.parametrize("classes", [1, 31, 32, 70])
def test_predictions_match_reference_naive_bayes(
    spark, tmp_path, monkeypatch, many_tasks, classes
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 200)
    rng = Random(classes)

    def make_random_text(vocab_size):
        return " ".join(
            rng.choices(make_filler_text(vocab_size).split(), k=rng.randrange(12))
        )

    train_pairs = [(make_random_text(200), f"class {n % classes}") for n in range(150)]
    test_texts = [make_random_text(300) for _ in range(100)]
    class_counts = Counter(label for _, label in train_pairs)
    term_counts = defaultdict(Counter)
    for words, label in train_pairs:
        term_counts[label].update([*words.split(), "source:"])
    vocabulary = set().union(*term_counts.values())

    def compute_loss(words, label):
        smoothed_total = term_counts[label].total() + len(vocabulary)
        terms = [term for term in [*words.split(), "source:"] if term in vocabulary]
        log_likelihood = sum(
            log((term_counts[label][term] + 1) / smoothed_total) for term in terms
        )
        return round(-log(class_counts[label] + 1) - log_likelihood, 6)

    examples = make_examples(
        spark, "category", train_pairs, [(words, "class 0") for words in test_texts]
    )
    evaluation = learn_label(examples, str(tmp_path / "model"), count_repeats=True)
    assert collect_tuples(evaluation.predictions, "article_id", "predicted") == [
        (str(n), min((compute_loss(words, label), label) for label in class_counts)[1])
        for n, words in enumerate(test_texts, len(train_pairs))
    ]


def test_importance_model_learns_from_rare_terms(spark, tmp_path):
    rare_pairs = [("earthquake", 10), ("weather", 2)]
    examples = make_examples(
        spark,
        "importance",
        [(make_filler_text(2000), 4)] * 20 + rare_pairs * 3,
        rare_pairs,
    )
    assert importance.learn_importance(examples, str(tmp_path / "model")).quality < 1


def test_finds_rare_topic_in_imbalanced_corpus(spark):
    texts = ["goal match"] * 500 + ["vote bill"] * 497 + ["comet orbit"] * 3
    articles = [
        {"article_id": str(n), "content_clean": text} for n, text in enumerate(texts)
    ]
    assignments_df = topics.learn_topics(
        create_local_df(spark, articles, schemas.SILVER)
    )
    assert collect_tuples(assignments_df.groupBy("topic_terms").count()) == [
        ("bill, vote", 497),
        ("comet, orbit", 3),
        ("goal, match", 500),
    ]
