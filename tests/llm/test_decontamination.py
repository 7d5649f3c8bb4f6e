import random

import duckdb
import pyarrow as pa
import pytest

from kerbflow.definitions import load_sql
from kerbflow.llm.decontamination import (
    drop_contaminated,
    find_contained_items,
    flag_contaminated,
)
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.llm import plain
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    documents,
    apply_random_edits,
    generate_edge_case_texts,
    generate_text,
    add_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def compute_expected_containment(docs, items) -> list[dict]:
    def build_shingle_sets(rows, size):
        return [
            (key, plain.shingles(plain.plain_words(text), size))
            for key, text in set(rows)
        ]

    shingle_sizes = {item: min(len(plain.plain_words(item[1])), 5) for item in items}
    return [
        {
            "doc_id": doc_id,
            "item_id": item_id,
            "containment": len(item_shingles & doc_shingles) / len(item_shingles),
        }
        for size in set(shingle_sizes.values()) - {0}
        for doc_id, doc_shingles in build_shingle_sets(docs, size)
        for item_id, item_shingles in build_shingle_sets(
            (item for item in items if shingle_sizes[item] == size), size
        )
        if item_shingles
        and 100 * len(item_shingles & doc_shingles) >= 80 * len(item_shingles)
    ]


@pytest.mark.parametrize("shortest, block_bytes", [(3, 1 << 20), (25, 5000)])
def test_containment_matches_brute_force(spark, shortest, block_bytes):
    rng = random.Random(shortest)
    items = [
        (item_id, generate_text(rng, shortest + 2 * item_id)) for item_id in range(25)
    ]
    docs = generate_edge_case_texts()
    for doc_id in range(200):
        item = rng.choice(items)[1]
        reformatted = item.upper().replace(" ", ",\n“")
        leaked_text = rng.choice(
            [
                item,
                reformatted,
                apply_random_edits(rng, item, 1),
                item[: len(item) * 5 // 6],
            ]
        )
        padding = rng.choice([0, 10, 300, 5000])
        docs.append(
            (
                doc_id,
                f"{generate_text(rng, padding)} {leaked_text} {generate_text(rng, padding)}",
            )
        )
    docs += [
        (None, items[9][1]),
        docs[-1],
        (500, f"{generate_text(rng, 150_000)} {items[3][1]}"),
    ]
    items += [(None, items[7][1]), (100, None), (101, " ?! "), items[8]]
    matches_df = find_contained_items(
        add_conflicting_columns(documents(spark, docs), "item_id"),
        spark.createDataFrame(items, ITEM_SCHEMA),
        block_bytes=block_bytes,
    )
    expected = compute_expected_containment(docs, items)
    assert len({row["containment"] for row in expected}) > 10
    assert_same_rows(matches_df, expected)


def test_finds_short_items_in_longer_documents(spark):
    item_texts = ["k", "l m", "n o p", "a b c d", "a b c d e"]
    items_df = spark.createDataFrame(list(enumerate(item_texts)), ITEM_SCHEMA)
    doc_texts = [
        "x y z K x y",
        "x y z L, m",
        "n o p",
        "x a b c d x",
        "a b c d e k",
        "kk m l n o",
        "p",
    ]
    docs_df = documents(spark, enumerate(doc_texts))
    matches_df = find_contained_items(docs_df, items_df).select("doc_id", "item_id")
    assert collect_sorted_tuples(matches_df) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 0),
        (4, 3),
        (4, 4),
    ]
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow()).register(
            "benchmark", items_df.toArrow()
        )
        expected = pa.table(connection.sql(load_sql("benchmark_contamination")))
    flagged_df = flag_contaminated(docs_df, items_df).select(expected.column_names)
    assert_same_rows(flagged_df, expected.to_pylist())


def test_contamination_is_evaluated_per_row(spark):
    item = "a b c d e f g h i"
    rows = [(1, f"x {item}"), (2, "a b c d e f g h"), (3, "a b c d e f g"), (4, None)]
    docs_df = add_conflicting_columns(
        documents(spark, [*rows, (None, item), (None, "clean"), rows[2]])
    )
    items_df = spark.createDataFrame([(1, item), (None, f"x {item}")], ITEM_SCHEMA)
    flagged_df = flag_contaminated(docs_df, items_df)
    assert "Join" not in get_physical_plan(flagged_df)
    assert collect_sorted_tuples(
        flagged_df.select("doc_id", "contaminated", "n_items", "containment")
    ) == [
        (None, False, 0, 0.0),
        (None, True, 2, 1.0),
        (1, True, 2, 1.0),
        (2, True, 1, 0.8),
        (3, False, 0, 0.0),
        (3, False, 0, 0.0),
        (4, False, 0, 0.0),
    ]
    clean_rows = collect_dicts(drop_contaminated(docs_df, items_df))
    assert sorted(str(row["doc_id"]) for row in clean_rows) == ["3", "3", "4", "None"]
    assert_conflicting_columns_unchanged(clean_rows)
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 7
