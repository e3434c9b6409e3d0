"""Tests for similarity joins and clustering against brute-force pairwise comparison."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from math import log, sqrt
from random import Random

import pytest
from pyspark.sql import functions as F

from riskframe.matching import jaccard, meaning, signatures, word_counts
from riskframe.matching.components import connected_components
from riskframe.matching.corpus import Corpus, company_and_category
from riskframe.matching.meaning import deduplicate_semantically, label_incidents
from riskframe.matching.names import cluster_company_names, suggest_companies
from riskframe.sources.tables import read_table
from tests.building import (
    days_ago,
    make_df,
    make_raw_records,
    stored_events,
    make_input_table,
)
from tests.comparing import collect_dicts, collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def collect_groups(labelled):
    groups = defaultdict(set)
    for member, label in labelled:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def reference_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def apply_random_edits(rng, items, alphabet, num_edits):
    items = list(items)
    for _ in range(num_edits):
        pos = rng.randint(0, len(items))
        items[pos : pos + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return items


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for n, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[n] + (left_char != right_char),
                    prev_row[n + 1] + 1,
                    row[n] + 1,
                )
            )
    return row[-1]


@pytest.fixture(
    params=[(100, 64), (0, 64), (25, 6), (0, 0)],
    ids=["rare", "frequent", "mixed", "long"],
)
def retold_events(request, monkeypatch):
    """Build near-duplicate events, patching join thresholds to exercise each signature type."""
    monkeypatch.setattr(signatures, "FREQUENT_ABOVE", request.param[0])
    monkeypatch.setattr(signatures, "LONG_ABOVE", request.param[1])
    rng = Random(sum(request.param))
    vocabulary = [f"w{int(rng.paretovariate(0.4)) % 70}" for _ in range(500)]
    originals = [
        rng.choices(vocabulary, k=size)
        for size in (1, 2, 3, 4, 6, 8, 9, 12, 20, 40) * 2
    ]
    texts = [
        " ".join(
            apply_random_edits(
                rng, rng.choice(originals), vocabulary, rng.randint(0, 5)
            )
        )
        for _ in range(350)
    ]
    companies = ["Orla Gas", "Orla GAS", "Orla Gas", "Tarvel"]
    return stored_events(
        *(
            {"description": text, "company_name": rng.choice(companies)}
            for text in [*texts, None, "?"]
        )
    )


def reference_candidate_pairs(events):
    """Return all within-block event pairs with term counts, plus document frequencies.

    Events with no tokens are skipped.
    """
    tokenized = [
        (event, term_counts)
        for event in collect_dicts(events)
        if (
            term_counts := Counter(
                re.findall("[a-z0-9]+", (event["description"] or "").lower())
            )
        )
    ]
    blocks = defaultdict(list)
    for event, term_counts in tokenized:
        blocks[event["company_name"].lower(), event["category"]].append(
            (event["stored_id"], term_counts)
        )
    doc_freqs = Counter(term for _, term_counts in tokenized for term in term_counts)
    return [
        pair for block in blocks.values() for pair in combinations(block, 2)
    ], doc_freqs


@pytest.mark.usefixtures("no_broadcasts")
def test_hub_edges_produce_same_components_as_all_pairs(retold_events, monkeypatch):
    monkeypatch.setattr(jaccard, "CROWDED_ABOVE", 2)
    join = jaccard.JaccardJoin(Corpus(retold_events, company_and_category()), 0.75)
    pairs, edges = (
        collect_rows(df, "left_id", "right_id") for df in (join.pairs(), join.links())
    )
    text_ids = {text_id for pair in pairs for text_id in pair}
    assert set(edges) < set(pairs)
    assert reference_connected_components(
        text_ids, edges
    ) == reference_connected_components(text_ids, pairs)


def test_large_near_duplicate_cluster_has_linear_edge_count():
    notices = (
        {"description": f"the plant is shut for repairs, see notice {n}"}
        for n in range(3_000)
    )
    corpus = Corpus(stored_events(*notices), company_and_category())
    assert jaccard.JaccardJoin(corpus, 0.75).links().count() == 2_999


@pytest.fixture
def candidate_counts(monkeypatch):
    """Record the number of candidate pairs generated by each join."""
    counts = []
    original_candidates = signatures.candidates

    def spy_candidates(*args):
        counts.append((pairs := original_candidates(*args)).count())
        return pairs

    monkeypatch.setattr(signatures, "candidates", spy_candidates)
    return counts


@pytest.mark.parametrize("links_per_task", [10_000, 40])
def test_connected_components_on_chain_star_and_random_graphs(links_per_task):
    rng = Random(0)
    chain = rng.sample(range(400), 400)
    edges = list(zip(chain, chain[1:])) + [
        (1_000, leaf) for leaf in range(1_000, 1_200)
    ]
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(170)
    ]
    graph = make_df(
        "block int, left_id string, right_id string",
        (
            {"block": a // 1_000, "left_id": str(a), "right_id": str(b)}
            for a, b in edges
        ),
    )
    labels = connected_components(graph, links_per_task).select(
        F.col("node").cast("int"), "component"
    )
    nodes = {node for edge in edges for node in edge}
    labelled = collect_rows(labels)
    assert len(labelled) == len(nodes)
    assert collect_groups(labelled) == reference_connected_components(nodes, edges)


def random_misspellings(rng, count, max_edits):
    originals = [
        "a",
        "abé",
        "abbéab",
        "babéaabb",
        "ébbaabéabaé",
        "abébabbéaabébbaébaabéé",
    ]
    names = (
        apply_random_edits(rng, rng.choice(originals), "abé", rng.randint(0, max_edits))
        for _ in range(count)
    )
    return ["".join(name) for name in names if name]


def test_name_clusters_are_connected_components_at_edit_distance_one():
    names = random_misspellings(Random(0), 400, 4)
    long_names = {name for name in names if len(name) >= 8}
    edges = [pair for pair in combinations(long_names, 2) if edit_distance(*pair) == 1]
    clusters = cluster_company_names(
        make_raw_records(*({"company_name": name} for name in names))
    )
    assert collect_groups(
        collect_rows(clusters, "company_key", "canonical_key")
    ) == reference_connected_components(names, edges)


def test_suggestions_include_all_names_within_edit_distance_two():
    known = set(random_misspellings(Random(1), 150, 2))
    requested = set(random_misspellings(Random(2), 300, 4))
    suggestions = suggest_companies(
        make_input_table(
            "company_lookups", ({"company_name": name} for name in requested)
        ),
        stored_events(*({"company_name": name} for name in known)),
        suggestions=len(known),
    )
    distances = [
        (query, name, edit_distance(query, name))
        for query in requested - known
        for name in known
    ]
    expected = sorted(row for row in distances if row[2] <= 2)
    assert (
        collect_rows(suggestions, "requested_key", "company_key", "distance")
        == expected
    )


def test_incident_precision_and_recall_against_analyst_labels(spark, sample_tables):
    labelled = label_incidents(read_table(spark, sample_tables, "stored_events"))
    incident_by_id = dict(collect_rows(labelled, "stored_id", "component"))
    pair_labels = read_table(spark, sample_tables, "pair_labels").dropna()
    confusion_matrix = Counter(
        (incident_by_id[left] == incident_by_id[right], label)
        for _, left, right, label in collect_rows(pair_labels)
    )
    true_positives = confusion_matrix[True, True]
    assert true_positives / (true_positives + confusion_matrix[True, False]) > 0.95
    assert true_positives / (true_positives + confusion_matrix[False, True]) > 0.8


def test_paraphrases_are_deduplicated_with_linear_candidate_count(candidate_counts):
    rng = Random(0)
    choices = [
        ("A strike", "A walkout", "A stoppage"),
        ("halted", "stopped", "delayed"),
        ("4417 parcels at the Vorlan depot, says Kesmir Oduth",),
        ("today", "this morning", "overnight"),
    ]
    paraphrases = [
        {
            "company_name": f"Carrier {count}",
            "description": " ".join(map(rng.choice, choices)) + f" (wire {count}x{n})",
            "published_at": days_ago(rng.randrange(6)),
        }
        for count in (7, 100, 3_000)
        for n in range(count)
    ]
    deduplicated = deduplicate_semantically(stored_events(*paraphrases))
    assert collect_rows(deduplicated, "report_count") == [(7,), (100,), (3_000,)]
    assert sum(candidate_counts) < 30 * len(paraphrases)


def test_identical_descriptions_one_year_apart_are_separate_incidents():
    events = stored_events(
        {
            "description": "A strike halted the Vorlan depot",
            "published_at": days_ago(365),
        },
        {"description": "A strike halted the Vorlan depot"},
        {
            "description": "A strike halted the Vorlan depot",
            "published_at": days_ago(7),
        },
        {"description": "A walkout halted the Vorlan depot"},
    )
    assert collect_rows(
        deduplicate_semantically(events), "stored_id", "report_count"
    ) == [(1, 1), (2, 3)]


def test_deduplication_requires_matching_rare_terms_embedding_company_and_time_window():
    def embed(text):
        is_stoppage = text.rlike("strike|walkout")
        return F.array(is_stoppage, ~is_stoppage).cast("array<float>")

    events = stored_events(
        {"description": "A strike at the Vorlan depot"},
        {
            "description": "Vorlan depot hit by walkout",
            "confidence": 0.9,
            "category": "leadership",
        },
        {"description": "A fire at the Vorlan depot"},
        {"description": "Kesmir yard strike ends"},
        {
            "description": "A strike at the Vorlan depot again",
            "published_at": days_ago(60),
        },
        {"description": "A strike at the Vorlan depot", "company_name": "Tarvel"},
        {"description": None},
    )
    deduplicated = collect_rows(
        deduplicate_semantically(events, embed), "stored_id", "report_count"
    )
    assert deduplicated == [(2, 2), (3, 1), (4, 1), (5, 1), (6, 1), (7, 1)]


@pytest.mark.parametrize("by_period", [False, True])
def test_term_counts_are_exact_when_large_blocks_are_split_into_tiles(
    by_period, monkeypatch
):
    monkeypatch.setattr(word_counts, "TILE_WORDS", 200)
    rng = Random(0)
    texts = [
        {
            "text_id": n,
            "block": rng.choice(["large", "larger", "larger", f"small {n % 20}"]),
            "period": rng.randint(-2, 4) if by_period else 0,
            "copies": rng.randint(1, 3),
            "terms": sorted(
                int(rng.paretovariate(0.5)) for _ in range(rng.randint(1, 9))
            ),
        }
        for n in range(300)
    ]

    def compute_term_stats(text, term):
        texts_with_term = [other for other in texts if term in other["terms"]]
        block_periods = {(other["block"], other["period"]) for other in texts_with_term}
        frequency = (
            len(block_periods)
            if by_period
            else sum(other["copies"] for other in texts_with_term)
        )
        periods = [
            other["period"]
            for other in texts_with_term
            if other["block"] == text["block"]
        ]
        window_count = sum(abs(period - text["period"]) <= 1 for period in periods)
        spread = (len(periods) > 1) + (window_count > 1) + (window_count > 4)
        return frequency, term, text["terms"].count(term), spread

    texts_df = make_df(
        "text_id long, block string, period long, copies long, terms array<long>", texts
    )
    term_stats = word_counts.count_terms(texts_df, 4, by_period)
    actual = collect_rows(
        term_stats, "text_id", "frequencies", "terms", "counts", "spreads"
    )
    assert [list(zip(*arrays)) for _, *arrays in actual] == [
        sorted(compute_term_stats(text, term) for term in set(text["terms"]))
        for text in texts
    ]


@pytest.fixture
def key_counts(monkeypatch):
    """Record the total number of join keys on both sides of each join."""
    counts = []
    original_candidates = signatures.candidates

    def spy_candidates(probe_keys, index_keys, pair_filter):
        counts.append(probe_keys.count() + index_keys.count())
        return original_candidates(probe_keys, index_keys, pair_filter)

    monkeypatch.setattr(signatures, "candidates", spy_candidates)
    return counts


@pytest.fixture
def widespread_words():
    """Build two reports for each of 150 companies, all sharing the same 20 terms."""
    shared_text = " ".join(f"w{n}" for n in range(20))
    reports = ((f"Carrier {n // 2}", f"{shared_text} n{n % 2}") for n in range(300))
    return stored_events(
        *({"company_name": name, "description": text} for name, text in reports)
    )


def test_globally_frequent_terms_add_no_extra_join_keys(widespread_words, key_counts):
    assert (
        collect_rows(deduplicate_semantically(widespread_words), "report_count")
        == [(2,)] * 150
    )
    assert sum(key_counts) <= 3 * 20 * 300


@pytest.mark.usefixtures("no_broadcasts")
def test_incidents_in_dense_blocks_match_brute_force_components(monkeypatch):
    monkeypatch.setattr(meaning, "CROWDED_ABOVE", 3)
    monkeypatch.setattr(signatures, "FREQUENT_ABOVE", 6)
    monkeypatch.setattr(signatures, "LONG_ABOVE", 5)
    rng = Random(0)
    texts = [
        {f"w{int(rng.paretovariate(0.35))}" for _ in range(rng.randint(1, 12))}
        for _ in range(600)
    ]
    reports = ((" ".join(text), days_ago(rng.randrange(70))) for text in texts)
    events = stored_events(
        *({"description": text, "published_at": ts} for text, ts in reports)
    )
    max_gap_seconds = 7 * 86_400
    timestamps = dict(
        collect_rows(events.select("stored_id", F.unix_seconds("published_at")))
    )
    periods = [ts // (max_gap_seconds + 1) for ts in timestamps.values()]
    period_counts = Counter(
        word for word, _ in {(w, p) for text, p in zip(texts, periods) for w in text}
    )
    squared_weights = {
        word: (1 + log((len(set(periods)) + 1_000) / n)) ** 6
        for word, n in period_counts.items()
    }

    def sum_squared_weights(words):
        return sum(squared_weights[word] for word in words)

    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(zip(timestamps, texts), 2)
        if abs(timestamps[a] - timestamps[b]) <= max_gap_seconds
        and sum_squared_weights(left & right)
        >= 0.2 * sqrt(sum_squared_weights(left) * sum_squared_weights(right))
    ]
    labelled = label_incidents(events, lambda _: F.lit([1.0]).cast("array<float>"))
    assert collect_groups(
        collect_rows(labelled, "stored_id", "component")
    ) == reference_connected_components(timestamps, edges)
