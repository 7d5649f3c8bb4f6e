import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbflow.llm.line_dedup import remove_copied_blocks
from kerbflow.llm.patience import common_blocks
from tests.compare import assert_same_rows, collect_dicts
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_edge_case_texts,
    generate_text,
    add_conflicting_columns,
)


def longest_common_length(left, right) -> int:
    lengths = [0] * (len(right) + 1)
    for left_item in left:
        previous = lengths[:]
        for j, right_item in enumerate(right):
            lengths[j + 1] = (
                previous[j] + 1
                if left_item == right_item
                else max(previous[j + 1], lengths[j])
            )
    return lengths[-1]


@given(st.text("abcde", max_size=20), st.text("abcde", max_size=20))
def test_common_blocks_are_contiguous_and_ordered_in_right_sequence(left, right):
    offset = 0
    for block in common_blocks(left, right):
        offset = right.index(left[block.start : block.stop], offset) + len(block)


@given(*[st.lists(st.integers(0, 25), unique=True)] * 2)
def test_alignment_of_unique_items_matches_lcs_length(left, right):
    assert sum(map(len, common_blocks(left, right))) == longest_common_length(
        left, right
    )


def test_alignment_extends_from_unique_anchors_to_repeated_items():
    assert common_blocks("x--A--y", "-z--A--w-") == [range(1, 6)]
    assert common_blocks("-" * 50_000, "-" * 50_000) == [range(50_000)]


def test_removes_duplicate_blocks_from_later_documents_only(spark):
    rng = random.Random(8)
    a, b, c, d, prefix, suffix, boilerplate = (generate_text(rng, 12) for _ in range(7))
    passage = generate_text(rng, 60)
    quote = generate_text(rng, 20)
    cases = [
        (1, [boilerplate, a, b, c, d], [boilerplate, a, b, c, d]),
        (2, [prefix, f"  {a}\r", "", b, suffix], [prefix, suffix]),
        (3, [boilerplate, a, b, c, d], []),
        (4, [a, "something between", b], [a, "something between", b]),
        (5, [d, c], [d, c]),
        (6, [passage, "first"], [passage, "first"]),
        (7, [quote, quote], [quote, quote]),
        (8, [c, d, "mine", passage, "", quote], ["mine", ""]),
        (8, [c, d, "mine", passage, "", quote], ["mine", ""]),
        (None, [passage], [passage]),
        *(
            (100 + n, [boilerplate, f"own {n}", passage], [boilerplate, f"own {n}"])
            for n in range(40)
        ),
    ]
    edge_case_rows = generate_edge_case_texts()
    long_text = dict(edge_case_rows)[9006]
    for offset in (0, 2000, 3998):
        cases.append(
            (
                10_000 + offset,
                ["a", *long_text.split("\n")[offset:][:2], "z"],
                ["a", "z"],
            )
        )
    rows = (
        [(i, "\n".join(lines)) for i, lines, _ in cases]
        + edge_case_rows
        + [(9500, f"new\n{long_text}")]
    )
    expected = (
        [(i, "\n".join(lines)) for i, _, lines in cases]
        + edge_case_rows
        + [(9500, "new")]
    )
    cleaned = collect_dicts(
        remove_copied_blocks(
            add_conflicting_columns(documents(spark, rows)), rare_holders=10
        )
    )
    assert_same_rows(
        [{"id": row["doc_id"], "text": row["text"]} for row in cleaned],
        [{"id": doc_id, "text": text} for doc_id, text in expected],
    )
    assert_conflicting_columns_unchanged(cleaned)
    rows_by_id = {row["doc_id"]: row for row in cleaned}
    spans = [tuple(block.values()) for block in rows_by_id[8]["copied_blocks"]]
    assert spans == [(0, 1, 1), (3, 3, 6), (5, 5, 7)]
    assert (rows_by_id[8]["n_removed_lines"], rows_by_id[1]["copied_blocks"]) == (4, [])


def deduplicate_blocks_brute_force(
    texts: list[list[str]], min_words: int
) -> list[list[str]]:
    """Remove every span of lines with at least ``min_words`` words that occurs in an earlier text."""
    seen, cleaned = set(), []
    for lines in texts:
        spans = list(combinations(range(len(lines) + 1), 2))
        duplicate_indices = {
            index
            for start, stop in spans
            if tuple(lines[start:stop]) in seen
            and len(" ".join(lines[start:stop]).split()) >= min_words
            for index in range(start, stop)
        }
        cleaned.append(
            [line for index, line in enumerate(lines) if index not in duplicate_indices]
        )
        seen |= {tuple(lines[start:stop]) for start, stop in spans}
    return cleaned


def collect_cleaned_lines(spark, texts: list[list[str]], **options) -> list[list[str]]:
    docs_df = documents(spark, enumerate(map("\n".join, texts)))
    cleaned_df = remove_copied_blocks(docs_df, **options).select("doc_id", "text")
    return [text.splitlines() for _, text in sorted(cleaned_df.collect())]


def test_removes_reordered_repeated_and_concatenated_blocks(spark):
    rng = random.Random(9)
    first, second, repeated = (generate_text(rng, 60) for _ in range(3))
    short_lines = [generate_text(rng, 7) for _ in range(8)]
    cases = [
        ([first, "one", second], [first, "one", second]),
        ([second, "two", first], ["two"]),
        (["three", first, "four", first, "five"], ["three", "four", "five"]),
        (["six", repeated, repeated, "seven"], ["six", repeated, repeated, "seven"]),
        (["eight", repeated, "nine"], ["eight", "nine"]),
        *(([line], [line]) for line in short_lines),
        (short_lines, short_lines),
        (["ten", *short_lines], ["ten"]),
    ]
    assert collect_cleaned_lines(spark, [lines for lines, _ in cases]) == [
        expected for _, expected in cases
    ]


@pytest.mark.parametrize("rare_holders", [0, 100])
def test_block_deduplication_matches_brute_force(spark, rare_holders):
    rng = random.Random(10)
    line_pool = [
        generate_text(rng, size) for size in rng.choices([1, 1, 1, 2, 3, 5, 9], k=40)
    ]
    texts = [rng.choices(line_pool, k=60)]
    for _ in range(150):
        copied_blocks = (
            rng.choice(texts)[rng.randrange(40) :][: rng.randrange(12)]
            for _ in range(5)
        )
        texts.append(
            [
                line
                for block in copied_blocks
                for line in block + rng.choices(line_pool, k=5)
            ]
        )
    expected = deduplicate_blocks_brute_force(texts, min_words=8)
    assert 0 < sum(map(len, expected)) < sum(map(len, texts))
    assert (
        collect_cleaned_lines(spark, texts, min_words=8, rare_holders=rare_holders)
        == expected
    )
