import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from kerbflow.llm import joins
from kerbflow.llm.arrays import Ragged, sizes_to_offsets
from kerbflow.llm.components import connected_components
from kerbflow.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from kerbflow.llm.sketches import EMPTY_BIN, similarity_sketches
from tests.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm import plain
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    documents,
    apply_random_edits,
    generate_edge_case_texts,
    generate_text,
    add_conflicting_columns,
)


def compute_expected_components(rows, config: SimilarityConfig) -> list[dict]:
    shingled = [
        (i, plain.shingles(plain.spaced_words(t), config.shingle_words))
        for i, t in rows
    ]
    shingle_sets = {
        doc_id: shingles
        for doc_id, shingles in shingled
        if doc_id is not None and shingles
    }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if 100 * (overlap := len(left & right))
        >= config.min_percent * (len(left) + len(right) - overlap)
    ]
    component_ids = plain.find_connected_components(set(shingle_sets), edges)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": component_ids.get(doc_id, doc_id),
            "kept": component_ids.get(doc_id, doc_id) == doc_id,
        }
        for doc_id, shingles in shingled
    ]


def generate_near_duplicate_corpus() -> list[tuple]:
    """Generate duplicates, edits above and below the threshold, an edit chain and a shared passage."""
    rng = random.Random(1)
    base, unseen, passage, chain = *(generate_text(rng, 150) for _ in range(3)), [
        generate_text(rng, 100)
    ]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *[base] * 30,
        base.upper().replace("É", "é").replace("Ñ", "ñ").replace(" ", "\t\n"),
        *(apply_random_edits(rng, base, rng.randint(1, 8)) for _ in range(80)),
        *(apply_random_edits(rng, unseen, rng.randint(2, 3)) for _ in range(60)),
        *(f"{passage} {generate_text(rng, rng.randint(10, 120))}" for _ in range(60)),
        *chain,
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(40)),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *generate_edge_case_texts()]


@pytest.mark.parametrize(
    "likeness, broadcast_bytes",
    [(SimilarityConfig(4), 1 << 20), (SimilarityConfig(), -1)],
)
def test_groups_match_brute_force_comparison(
    spark, monkeypatch, likeness, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = generate_near_duplicate_corpus()
    grouped_df = group_near_duplicates(
        add_conflicting_columns(documents(spark, rows)), likeness
    )
    assert_same_rows(grouped_df, compute_expected_components(rows, likeness))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    exactly_80_percent = "a b c d e f g h"
    below_threshold = "k l m n o p q"
    rows = [
        (1, f"{exactly_80_percent} i"),
        (1, f"{exactly_80_percent} i"),
        (2, exactly_80_percent),
        (3, f"{below_threshold} r"),
        (4, below_threshold),
        (5, None),
        (6, ""),
        (None, below_threshold),
    ]
    deduplicated = collect_dicts(
        drop_near_duplicates(add_conflicting_columns(documents(spark, rows)))
    )
    assert sorted(str(row["doc_id"]) for row in deduplicated) == [
        "1",
        "3",
        "4",
        "5",
        "6",
        "None",
    ]
    assert_conflicting_columns_unchanged(deduplicated)


def test_connected_components_merge_across_tasks(spark):
    rng = random.Random(2)
    ids = rng.sample(range(-500, 500), 400)
    edges = [
        *pairwise(ids[:120]),
        *((ids[120], leaf) for leaf in ids[121:300]),
        (ids[0], ids[0]),
    ]
    edges += [tuple(rng.sample(ids[300:], 2)) for _ in range(70)] + edges[:5]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=100
    )
    expected = plain.find_connected_components(set(ids), edges)
    assert collect_sorted_tuples(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def compute_sketches(*sets: np.ndarray, size: int = 256) -> np.ndarray:
    return similarity_sketches(
        Ragged(np.concatenate(sets), sizes_to_offsets([*map(len, sets)])), size
    )


@pytest.mark.parametrize("union", [5, 50, 5000])
def test_sketches_are_dense_and_estimate_jaccard_similarity(union):
    rng, estimates = np.random.default_rng(union), []
    for _ in range(40):
        hashes = rng.integers(0, 2**64, union, np.uint64)
        full_sketch, subset_sketch = compute_sketches(hashes, hashes[: union * 4 // 5])
        assert EMPTY_BIN not in full_sketch and EMPTY_BIN not in subset_sketch
        estimates.append(np.mean(full_sketch == subset_sketch))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015)
    assert np.std(estimates) < 0.035


def test_sketch_is_independent_of_other_sets_in_batch():
    singleton = np.array([7], np.uint64)
    empty = np.zeros(0, np.uint64)
    sketches = compute_sketches(np.arange(900, dtype=np.uint64), empty, singleton)
    assert (
        sketches[2] == compute_sketches(singleton)[0]
    ).all() and EMPTY_BIN not in sketches[2]
    assert (sketches[1] == EMPTY_BIN).all()
