import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from kerbflow.llm import batches, words
from kerbflow.llm.arrays import pack, unpack
from tests.llm import plain

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "ab" * 4,
    "ab" * 30,
    "7",
    "\0",
    " ",
    "\n",
    "\u00a0",
    ".",
    "“",
    "日",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
TEXT_LIST_STRATEGY = st.lists(st.none() | TEXT_STRATEGY, max_size=6)


def assert_hashes_one_to_one(hashes, expected: list[list]) -> None:
    assert hashes.sizes.tolist() == [len(row) for row in expected]
    pairs = set(zip(hashes.values.tolist(), (word for row in expected for word in row)))
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1] for pair in pairs})
    )


@given(TEXT_LIST_STRATEGY)
def test_tokens_map_one_to_one_to_hashes(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    assert_hashes_one_to_one(
        words.tokenize_whitespace(column).hashes(), [*map(plain.spaced_words, texts)]
    )
    assert_hashes_one_to_one(
        words.tokenize_alphanumeric(column).hashes(), [*map(plain.plain_words, texts)]
    )


@given(TEXT_LIST_STRATEGY, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, width):
    hashed = words.shingle_sets(
        words.tokenize_whitespace(pa.array(texts, pa.string())), width
    )
    expected = [plain.shingles(plain.spaced_words(text), width) for text in texts]
    for i, left in enumerate(expected):
        for j, right in enumerate(expected):
            assert np.isin(hashed.row(i), hashed.row(j)).sum() == len(left & right)


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers


def test_chunks_are_bounded_and_do_not_split_texts():
    texts = [None, "x" * (3 * batches.CHUNK_BYTES), *["y" * 100_000] * 40]
    batch = pa.record_batch({"text": texts})
    chunks = [chunk["text"].to_pylist() for chunk in batches.iter_chunks([batch])]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[1:])) <= batches.CHUNK_BYTES for chunk in chunks)
