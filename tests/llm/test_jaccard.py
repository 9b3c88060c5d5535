from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from epipanel.llm.components import connected_components
from epipanel.llm.divide_skip import InvertedIndex
from epipanel.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    count_links,
    group_near_duplicates,
    find_similar_pairs,
)
from epipanel.llm.tables import read_table
from tests.llm.corpora import create_documents_df, generate_text, split_words
from tests.support import values


def shingles(text):
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def links_of(shingle_sets):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]


def brute_force(texts):
    """Return each text's shingle count and component ID (the lowest index in its component)."""
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in links_of(shingle_sets):
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    return dict(enumerate(zip(map(len, shingle_sets), labels)))


def generate_edge_case_texts():
    """Generate chains, dense clusters and pairs of texts above and below the Jaccard threshold."""
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(1000)]
    texts = [None, "", " \n", " \n", "One two", "one\tTWO", "one two three", "É", "é"]
    texts += [" ".join(vocabulary[start : start + 74]) for start in range(0, 400, 10)]
    texts += [" ".join(vocabulary[start : start + 73]) for start in range(500, 900, 10)]
    for seed in range(150):
        words = generate_text(seed % 3, 120).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(0, 120, 7)] = rng.choice(["x", "y"])
        texts.append(" ".join(words))
    texts += [
        f"{generate_text(9, 30)} {generate_text(seed, 12)}" for seed in range(10, 40)
    ]
    texts += [generate_text(5, 9000), generate_text(5, 8000)]
    rng.shuffle(texts)
    return texts


@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=30),
    st.sets(st.integers(0, 14)),
    st.integers(1, 9),
    st.sets(st.integers(0, 29)),
)
def test_divide_skip_returns_exactly_the_eligible_sets_meeting_min_overlap(
    token_sets, query, min_overlap, excluded
):
    index = InvertedIndex(
        np.array([t for s in token_sets for t in s]),
        np.array(list(map(len, token_sets))),
    )
    eligible = bytearray(set_id not in excluded for set_id in range(len(token_sets)))
    overlaps = [
        (set_id, len(tokens & query))
        for set_id, tokens in enumerate(token_sets)
        if eligible[set_id]
    ]
    actual = index.occurrences(np.array(list(query), np.int64), min_overlap, eligible)
    assert list(actual) == [pair for pair in overlaps if pair[1] >= min_overlap]


def test_connected_components_on_shuffled_chain_and_star_graph(spark, tiny_tasks):
    chain = random.Random(0).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((99, n) for n in range(50, 99)),
        (7, 7),
        (None, 200),
    ]
    actual = connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected = dict.fromkeys(range(1, 24), 0) | dict.fromkeys(range(51, 100), 50)
    assert values(actual, "component", by="node") == expected


def test_groups_near_duplicates_across_many_small_shards(spark):
    texts = generate_edge_case_texts()
    groups = group_near_duplicates(
        create_documents_df(spark, texts), shard_shingles=800
    )
    assert values(groups, "n_shingles", "component_id", by="doc_id") == brute_force(
        texts
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_edge_case_texts()
    shingle_sets = list(map(shingles, texts))
    links, members = find_similar_pairs(
        create_documents_df(spark, texts), shard_shingles=800
    )
    classes = values(members, "class_id", by="doc_id")
    expected = {
        (
            *sorted((classes[i], classes[j])),
            len(shingle_sets[i] & shingle_sets[j]),
            len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in links_of(shingle_sets)
        if shingle_sets[i] != shingle_sets[j]
    }
    assert sorted(map(tuple, links.collect())) == sorted(expected)
    assert len(set(classes.values())) == len(
        set(filter(None, shingle_sets))
    ) + shingle_sets.count(frozenset())


def test_link_counts_include_duplicates_of_linked_documents(spark):
    texts = generate_edge_case_texts()
    shingle_sets = list(map(shingles, texts))
    link_counts = Counter(doc_id for link in links_of(shingle_sets) for doc_id in link)
    expected = {
        n: (shingle_sets.index(shingle_set) if shingle_set else n, link_counts[n])
        for n, shingle_set in enumerate(shingle_sets)
    }
    actual = count_links(create_documents_df(spark, texts), shard_shingles=800)
    assert values(actual, "class_id", "n_links", by="doc_id") == expected


def test_count_links_returns_no_rows_for_empty_input(spark):
    assert count_links(create_documents_df(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [(None, "a b", 1), (5, "A B", 2), (5, "A B", 2), (5, "c", 3)]
    rows += [(None, None, 4), (6, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, is_first int")
    deduplicated = sorted(
        map(tuple, drop_near_duplicates(docs).collect()), key=lambda row: row[2]
    )
    assert deduplicated == rows[2:]


def test_jaccard_join_matches_brute_force_on_sample_documents(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    texts = [
        doc.text for doc in sorted(read_table(spark, source_dir, "documents").collect())
    ]
    actual = values(
        jaccard_join(spark, source_dir), "n_shingles", "component_id", by="doc_id"
    )
    assert actual == brute_force(texts)
