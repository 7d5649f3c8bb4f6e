"""Unoptimized pure-Python reference implementations of the operators."""

import re
from string import ascii_lowercase, ascii_uppercase

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def spaced_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(tokens: list[str], shingle_size: int) -> set[tuple[str, ...]]:
    starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + shingle_size]) for start in starts}


def find_connected_components(
    node_ids: set[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in node_ids}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
