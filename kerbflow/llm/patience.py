"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Sequence

Match = tuple[int, int]


def common_blocks(left: Sequence[int], right: Sequence[int]) -> list[range]:
    """Return the index ranges of ``left`` that align with a contiguous range of ``right``."""
    blocks, previous = [], None
    for left_idx, right_idx in sorted(_find_matches(left, right)):
        start = (
            blocks.pop().start
            if previous == (left_idx - 1, right_idx - 1)
            else left_idx
        )
        blocks.append(range(start, left_idx + 1))
        previous = left_idx, right_idx
    return blocks


def _find_matches(left: Sequence[int], right: Sequence[int]) -> list[Match]:
    """Match the common prefix and suffix, then unique items, and repeat in the remaining gaps."""
    matches = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                left_range
                and right_range
                and left[left_range[end]] == right[right_range[end]]
            ):
                matches.append((left_range[end], right_range[end]))
                left_range, right_range = left_range[rest], right_range[rest]
        if not left_range or not right_range:
            continue
        right_indices = _unique_item_indices(right, right_range)
        unique_matches = [
            (idx, right_indices[item])
            for item, idx in _unique_item_indices(left, left_range).items()
            if item in right_indices
        ]
        if anchors := _longest_increasing_subsequence(unique_matches):
            matches += anchors
            boundaries = [
                (left_range.start - 1, right_range.start - 1),
                *anchors,
                (left_range.stop, right_range.stop),
            ]
            for low, high in zip(boundaries, boundaries[1:]):
                gaps.append((range(low[0] + 1, high[0]), range(low[1] + 1, high[1])))
    return matches


def _unique_item_indices(items: Sequence[int], index_range: range) -> dict[int, int]:
    indices = {}
    for idx in index_range:
        indices[items[idx]] = None if items[idx] in indices else idx
    return {item: idx for item, idx in indices.items() if idx is not None}


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Find the longest subsequence of matches ordered on both sides, using patience sorting."""
    pile_tops, chains = [], []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile : pile + 1] = [(match, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        match, chain = chain
        longest.append(match)
    return longest[::-1]
