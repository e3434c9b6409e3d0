"""Tests for model accuracy on held-out data and for model invariants."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.functions.dates import utc_date
from riskframe.functions.text import words
from riskframe.learning.embeddings import embed_terms, learn_synonym_vectors
from riskframe.learning.from_words import estimate_severities, suggest_categories
from riskframe.learning.logistic import fit_logistic
from riskframe.learning.same_incident import score_pairs
from riskframe.learning.severe_events import forecast_severe_events
from riskframe.learning.topics import tag_topics
from riskframe.learning.vocabulary import find_frequent_words, explode_distinct_words
from riskframe.queries import inputs, learning, matching
from riskframe.queries.sql import statement
from riskframe.rules import CATEGORIES
from riskframe.sources.tables import read_table
from tests.building import (
    AS_OF,
    make_df,
    make_raw_records,
    stored_events,
    make_input_table,
)
from tests.comparing import collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_predicted_categories_match_labels(spark, sample_tables):
    rows = collect_rows(learning.learn_category(spark, sample_tables))
    assert (
        mean(actual == predicted for _, actual, predicted, _ in rows if actual) > 0.85
    )
    assert all(
        predicted in CATEGORIES and 0 <= probability <= 1
        for *_, predicted, probability in rows
    )


def test_severity_model_outperforms_mean_baseline(spark, sample_tables):
    rows = collect_rows(learning.learn_severity(spark, sample_tables))
    mean_severity = (
        inputs.read_stored_events(spark, sample_tables)
        .agg(F.avg("severity"))
        .first()[0]
    )
    mae = mean(abs(actual - predicted) for _, actual, predicted in rows if actual)
    assert mae < 0.65 * mean(
        abs(actual - mean_severity) for _, actual, _ in rows if actual
    )
    assert all(1 <= predicted <= 5 for *_, predicted in rows)


def test_predictions_depend_only_on_description_tokens():
    train_df = stored_events(
        {"description": "loan default", "severity": 2},
        {"description": "chair resigns", "severity": 5, "category": "leadership"},
    )
    records = make_raw_records(
        {"description": "chair resigns"},
        {"description": " CHAIR, resigns!", "category": "weather", "severity": None},
        {"description": "οκ"},
    )
    first, second = collect_rows(suggest_categories(records, train_df))
    assert first[1:3] == ("financial", "leadership") and second[1:] == (
        None,
        *first[2:],
    )
    first, second = collect_rows(estimate_severities(records, train_df))
    assert first[2] == second[2] > 4


def test_text_models_handle_single_class_and_empty_training_data():
    single_class_df = suggest_categories(
        make_raw_records({}), stored_events({"category": "leadership"})
    )
    assert collect_rows(single_class_df) == [(1, "financial", "leadership", 1.0)]
    assert collect_rows(estimate_severities(make_raw_records({}), stored_events())) == [
        (1, 3, None)
    ]


@pytest.mark.parametrize("size", [2, 20_000])
def test_logistic_regression_handles_separable_constant_and_collinear_features(
    spark, size
):
    features = {
        "signal": F.col("id") % 2,
        "again": F.col("id") % 2,
        "constant": F.lit(1),
    }
    train_df = spark.range(size).withColumns({**features, "odd": F.col("id") % 2 == 1})
    probability = fit_logistic(train_df, list(features), "odd")
    (_, low), (_, high) = collect_rows(train_df.select("odd", probability).distinct())
    assert 0 <= low < 0.5 < high <= 1


def test_pair_predictions_match_held_out_labels(spark, sample_tables):
    rows = collect_rows(learning.learn_same_incident(spark, sample_tables).dropna())
    assert mean(label == predicted for _, label, _, predicted in rows) > 0.85


def test_pair_scores_are_symmetric_and_have_no_label_leakage(spark, tiny_tables):
    events = inputs.read_stored_events(spark, tiny_tables)
    labels = read_table(spark, tiny_tables, "pair_labels")
    _, left, right, _ = labels.first()

    def score_with_label(label):
        both_orders = [
            {"left_id": left, "right_id": right},
            {"left_id": right, "right_id": left},
        ]
        orphan_pair = {"left_id": left, "right_id": -1}
        extra_labels = make_input_table(
            "pair_labels", [*both_orders * 20, orphan_pair], same_incident=label
        )
        scored = score_pairs(labels.union(extra_labels), events).join(
            extra_labels, "pair_id", "left_semi"
        )
        return collect_rows(scored, "match_probability")

    positive_label_scores = score_with_label(True)
    assert (
        positive_label_scores
        == [positive_label_scores[0]] * 40
        == score_with_label(False)
    )


def test_forecast_ranks_companies_with_severe_events_higher(spark, sample_tables):
    rows = collect_rows(
        learning.predict_severe_events(spark, sample_tables),
        "had_severe",
        "probability",
    )
    positives, negatives = (
        np.array([p for label, p in rows if label is outcome])
        for outcome in (True, False)
    )
    assert np.mean(np.sign(positives[:, None] - negatives) + 1) / 2 > 0.7


def test_forecast_ignores_events_after_cutoff(spark, sample_tables):
    events = inputs.read_stored_events(spark, sample_tables)
    cutoff = AS_OF - timedelta(30)
    past_events = events.filter(utc_date("published_at") <= cutoff)
    with_future, without_future = (
        forecast_severe_events(df, cutoff).drop("had_severe")
        for df in (events, past_events)
    )
    assert collect_rows(with_future) == collect_rows(without_future)


def test_segments_are_compact_and_assign_companies_to_nearest_centroid(
    spark, sample_tables
):
    rows = collect_rows(learning.company_risk_segments(spark, sample_tables))
    counts = Counter(
        collect_rows(
            inputs.read_stored_events(spark, sample_tables), "company_name", "category"
        )
    )
    shares = np.array(
        [[counts[name, c] / total for c in CATEGORIES] for name, total, *_ in rows]
    )
    segments = np.array([row[2] for row in rows])
    distances = np.array([row[3] for row in rows])
    centroids = np.array(
        [shares[segments == segment].mean(axis=0) for segment in range(6)]
    )

    centroid_distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(rows)), segments]
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert (distances**2).sum() < 0.45 * ((shares - shares.mean(axis=0)) ** 2).sum()


def test_topic_model_recovers_synthetic_topics_within_category():
    topic_categories = {
        "phishing mail stole passwords": "cybersecurity",
        "ransomware locked servers": "cybersecurity",
        "dock strike delayed containers": "supply_chain",
    }
    fillers = ["sources say", "according to a spokesperson", "it emerged today"]
    events = [
        {"description": f"{topic}, {fillers[n % 3]} (case {n})", "category": category}
        for topic, category in topic_categories.items()
        for n in range(30)
    ]
    tagged = collect_rows(
        tag_topics(stored_events(*events, {"description": None}), topics=3)
    )
    assert tagged.pop()[2:] == (None, None, None)
    for event, (*_, label, fit_score) in zip(events, tagged, strict=True):
        assert (
            label.split()[0] in event["description"].split(",")[0] and fit_score > 0.9
        )


def make_themed_events(num_topics, words_per_topic):
    texts = (
        " ".join(f"t{topic}w{n}" for n in range(words_per_topic))
        for topic in range(num_topics)
    )
    return stored_events(*({"description": text} for text in texts for _ in range(10)))


@pytest.mark.parametrize(("themes", "size"), [(160, 20), (40, 25)])
def test_all_events_are_tagged_with_large_vocabulary_or_fewer_texts_than_topics(
    themes, size
):
    events = make_themed_events(themes, size)
    assert find_frequent_words(events).count() == themes * size
    assert tag_topics(events).dropna().count() == themes * 10


def test_topics_outnumber_categories_and_have_high_purity(spark, sample_tables):
    tagged = learning.description_topics(spark, sample_tables).dropna()
    category_counts = defaultdict(Counter)
    for topic, category in collect_rows(tagged, "topic_id", "category"):
        category_counts[topic][category] += 1
    assert len(category_counts) > 4 * len(CATEGORIES)
    assert (
        sum(max(counts.values()) for counts in category_counts.values())
        > 0.85 * tagged.count()
    )


def test_synonyms_in_paraphrases_get_similar_embeddings():
    text_pairs = [
        ("strike at depot", "walkout at depot"),
        ("fire at depot", "blaze at depot"),
    ] * 10
    paraphrases = make_df(
        "left_text string, right_text string",
        ({"left_text": a, "right_text": b} for a, b in text_pairs),
    )
    hashed = (
        F.transform(words(column), lambda x: F.xxhash64(x))
        for column in paraphrases.columns
    )
    term_vectors = learn_synonym_vectors(
        paraphrases.select(*hashed).toDF("left_terms", "right_terms")
    )
    texts = ["A strike!", "a walkout", "blaze", "unheard of", "of unheard"]
    terms = explode_distinct_words(
        stored_events(*({"description": text} for text in texts))
    )
    terms = terms.withColumns({"term": F.xxhash64("word"), "weight": F.lit(1.0)})
    strike, walkout, blaze, *oov_vectors = (
        row[1] for row in collect_rows(embed_terms(terms, term_vectors))
    )
    assert np.dot(strike, walkout) > 0.9
    assert np.dot(strike, blaze) < 0.3 and np.dot(strike, oov_vectors[0]) < 0.3
    assert np.dot(*oov_vectors) == pytest.approx(1)


@pytest.mark.usefixtures("no_broadcasts")
def test_models_cover_all_rows_of_edge_case_tables(spark, awkward_tables):
    events = inputs.read_stored_events(spark, awkward_tables)
    ids = {stored_id for (stored_id,) in collect_rows(events, "stored_id")}
    labels = collect_rows(read_table(spark, awkward_tables, "pair_labels"))

    scored = learning.learn_same_incident(spark, awkward_tables)
    expected = [
        (pair_id, label)
        for pair_id, left, right, label in labels
        if {left, right} <= ids
    ]
    assert (
        collect_rows(
            scored.filter("match_probability BETWEEN 0 AND 1"),
            "pair_id",
            "same_incident",
        )
        == expected
    )
    assert collect_rows(
        learning.description_topics(spark, awkward_tables), "stored_id"
    ) == collect_rows(events, "stored_id")
    incidents = matching.semantic_event_dedupe(spark, awkward_tables)
    assert incidents.agg(F.sum("report_count")).first()[0] == len(ids)
    segments = learning.company_risk_segments(spark, awkward_tables)
    assert segments.agg(F.sum("event_count")).first()[0] == len(ids)
