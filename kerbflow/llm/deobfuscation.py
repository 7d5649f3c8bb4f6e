"""Deobfuscation of words written with leetspeak, extra spacing or repeated letters.

Obfuscation is modeled as a noisy channel. Each suspicious span is expanded into a lattice of
candidate decodings, and the Viterbi algorithm selects the most likely one under the channel model
and a character 4-gram language model fitted on the corpus. The unchanged span is always a
candidate.

A word split into chunks looks like any other token sequence. It is detected by looking up the
concatenated chunks in a vocabulary, and the same language model decides whether to merge them.
"""

import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from statistics import mode
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbflow.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    build_hash_prefilter,
)
from kerbflow.llm.batches import count_cells
from kerbflow.llm.words import Words, tokenize_alphanumeric, to_utf8_buffer

# Maps each leetspeak character to the letters it can represent.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Channel costs in nats. An unchanged non-letter incurs the cost of choosing it within its class.
_SWAP_COST = 1.5
_REPEAT_COST = 2.0
_GAP_COST = 0.5
_CLASS_COST = math.log(10)
# Adjacent words can form another word by chance, so merge them only if that is far more likely.
_SPLIT_WORD_COST = math.log(100)
# Prefix length used to prefilter pairs of adjacent chunks against the vocabulary.
_PREFIX_BYTES = 8

_BOUNDARY, _DIGIT, _OTHER_LETTER = 0, 27, 28
_SYMBOLS, _ORDER = 32, 4
_NUM_STATES = _SYMBOLS ** (_ORDER - 1)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_LETTER = r"[^\W\d_]"
_SIGN = "[0-9!$*+@|]"
_PART = r"[\w!$*+@|]"
_SINGLE = r"(?:[^\W_]|[!$*+@|])"
_GAP = r"(?:[^\w!$*+@|'’]|_)+"
# Three or more single characters with separators of any length between them.
_SPACED_PATTERN = rf"(?P<spaced>{_SINGLE}(?:{_GAP}{_SINGLE}){{2,}}(?![\w$@]))"
# A doubled letter, or leetspeak characters adjacent to a letter.
_OBFUSCATION_HINT_PATTERN = (
    rf"(?P<letter>{_LETTER})(?:(?P=letter)|[!*+|]*[0-9$@])|{_SIGN}{_LETTER}"
)
_SUSPICIOUS = re.compile(
    rf"(?<!{_PART})(?:{_SPACED_PATTERN}|(?={_PART}*?(?:{_OBFUSCATION_HINT_PATTERN})){_PART}*[\w$@])"
)

_Candidates = list[tuple[str, float]]


def fit_character_costs(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on the documents and return its negative log probabilities.

    Counts are smoothed with Witten-Bell interpolation. Contexts do not cross word boundaries.
    """
    symbol_table = bytes(
        _encode_char(chr(byte)) if byte < 0x80 else _OTHER_LETTER for byte in range(256)
    )

    def encode_four_grams(texts: pa.Array) -> np.ndarray:
        data = (b"   " + to_utf8_buffer(texts, " ")[0].lower()).translate(
            symbol_table, _CONTINUATION_BYTES
        )
        symbols = np.frombuffer(data, np.uint8).astype(np.int32)
        bigrams = symbols[:-1] * _SYMBOLS + symbols[1:]
        return bigrams[:-2] * _SYMBOLS**2 + bigrams[2:]

    counts = count_cells(docs, encode_four_grams, _SYMBOLS**_ORDER).reshape(
        (_SYMBOLS,) * _ORDER
    )
    for boundary_counts in (
        counts[:, :, _BOUNDARY],
        counts[:, _BOUNDARY : _BOUNDARY + 1],
    ):
        merged = boundary_counts.sum(axis=(0, 1))
        boundary_counts[:] = 0
        boundary_counts[_BOUNDARY, _BOUNDARY] = merged
    counts[:, :, _BOUNDARY, _BOUNDARY] = 0
    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for backoff_level in reversed(range(_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(backoff_level)))
        num_types = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probs = (ngram_counts + num_types * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_types
        )
    costs = -np.log(probs, dtype=np.float32).ravel()
    costs[_BOUNDARY] = 0
    return costs


def make_deobfuscator(costs: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    """Return a function that lowercases and deobfuscates texts, mapping nulls to empty strings."""
    cost_table = memoryview(costs)

    @lru_cache(maxsize=100_000)
    def decode(stretch: str, is_spaced: bool) -> str:
        return _viterbi(
            _spaced_lattice(stretch) if is_spaced else _word_lattice(stretch),
            cost_table,
        )

    def iter_segments(text: str, starts: np.ndarray) -> Iterator[str]:
        end = 0
        for start in starts.tolist():
            if start >= end and (match := _SUSPICIOUS.match(text, start)):
                yield text[end:start]
                yield decode(match[0], bool(match["spaced"]))
                end = match.end()
        yield text[end:]

    def deobfuscate(texts: pa.Array) -> pa.Array:
        lowercased = [(text or "").lower() for text in texts.to_pylist()]
        starts = _find_suspicious_offsets(lowercased)
        decoded = (
            "".join(iter_segments(text, starts.row(row)))
            for row, text in enumerate(lowercased)
        )
        return pa.array(decoded, pa.string())

    return deobfuscate


def make_word_rejoiner(
    costs: np.ndarray, vocabulary: Sequence[bytes]
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that normalizes texts to alphanumeric tokens and rejoins split words.

    Only words in ``vocabulary``, which must be sorted, are rejoined. A word may be split into any
    number of chunks, with any separators between them.
    """
    cost_table = memoryview(costs)
    vocab_offsets = sizes_to_offsets([len(word) for word in vocabulary])
    counts = np.diff(vocab_offsets).clip(max=_PREFIX_BYTES)
    prefix_filter = build_hash_prefilter(
        _hash_prefixes(
            b"".join(vocabulary),
            np.repeat(vocab_offsets[:-1], counts),
            concat_ranges(1, counts),
        )
    )

    def find_last_chunk(
        letters: bytes, offsets: memoryview, first: int, end: int
    ) -> int:
        """Return the last chunk of the longest likely word at ``first``, or ``first`` if none."""
        best_last = first
        for last in range(first + 1, end):
            word = letters[offsets[first] : offsets[last + 1]]
            position = bisect_left(vocabulary, word)
            if position == len(vocabulary) or not vocabulary[position].startswith(word):
                break
            if vocabulary[position] == word:
                chunks = (
                    letters[offsets[idx] : offsets[idx + 1]]
                    for idx in range(first, last + 1)
                )
                split_cost = sum(
                    _word_cost(chunk.decode(), cost_table) for chunk in chunks
                )
                if (
                    _word_cost(word.decode(), cost_table) + _SPLIT_WORD_COST
                    < split_cost
                ):
                    best_last = last
        return best_last

    def rejoin(texts: pa.Array) -> pa.Array:
        words = tokenize_alphanumeric(texts)
        letters = words.data.replace(b" ", b"")
        offsets = sizes_to_offsets(words.lengths)
        candidate_starts = prefix_filter(
            _hash_prefixes(letters, offsets[:-2], offsets[2:] - offsets[:-2])
        )
        row_ends = words.offsets[
            np.searchsorted(words.offsets, candidate_starts, "right")
        ]
        data = bytearray(words.data)
        offsets = memoryview(offsets)
        last = -1
        for first, end in zip(candidate_starts.tolist(), row_ends.tolist()):
            if (
                first > last
                and (last := find_last_chunk(letters, offsets, first, end)) > first
            ):
                start = words.starts[first]
                stop = words.starts[last] + words.lengths[last]
                data[start:stop] = letters[offsets[first] : offsets[last + 1]].ljust(
                    stop - start
                )
        text_offsets = np.append(words.starts, len(data))[words.offsets]
        return pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(text_offsets), pa.py_buffer(data)
        )

    return rejoin


def _find_suspicious_offsets(texts: list[str]) -> Ragged:
    """Return every offset where ``_SUSPICIOUS`` matches in each text, with few false positives.

    Each offset starts either a word containing a leetspeak character, underscore or doubled
    character, or a sequence of single characters.
    """
    code_points = np.frombuffer(
        " ".join([*texts, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    char_counts = np.bincount(code_points)
    is_word_char, is_special_char = np.zeros((2, len(char_counts)), bool)
    alphabet = "".join(map(chr, np.flatnonzero(char_counts)))
    for table, pattern in ((is_word_char, _PART), (is_special_char, f"{_SIGN}|_")):
        table[[ord(char) for char in re.findall(pattern, alphabet)]] = True
    in_word = is_word_char.take(code_points)
    is_hint = is_special_char.take(code_points)
    is_hint[1:] |= in_word[1:] & (code_points[1:] == code_points[:-1])
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    is_suspicious = np.zeros(len(starts), bool)
    is_single_char = ends - starts == 1
    is_suspicious[np.searchsorted(starts, np.flatnonzero(is_hint), "right") - 1] = True
    is_suspicious[:-1] |= is_single_char[:-1] & (is_single_char | is_suspicious)[1:]
    starts = starts[is_suspicious]
    text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(starts, text_offsets)
    return Ragged(starts - np.repeat(text_offsets[:-1], np.diff(offsets)), offsets)


def _hash_prefixes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash up to the first ``_PREFIX_BYTES`` bytes of each span."""
    prefixes = Words(
        data, starts, lengths.clip(max=_PREFIX_BYTES), sizes_to_offsets([len(starts)])
    )
    return prefixes.hashes().values


def _encode_char(char: str) -> int:
    if char in ascii_lowercase:
        return ord(char) - ord("a") + 1
    return _DIGIT if char.isdigit() else _OTHER_LETTER if char.isalpha() else _BOUNDARY


def _decoding_candidates(char: str, times: int) -> _Candidates:
    """Return the candidate decodings and channel costs for a run of one character."""
    candidates = [(char * times, 0.0 if char.isalpha() else _CLASS_COST * times)]
    letters, cost = (
        (char, 0.0)
        if char.isalpha()
        else (CHAR_SUBSTITUTIONS.get(char, ""), _SWAP_COST)
    )
    for letter in letters:
        for count in range(1, min(times - (letter == char), 2) + 1):
            candidates.append(
                (letter * count, cost * times + _REPEAT_COST * (count < times))
            )
    return candidates


def _word_lattice(word: str) -> Iterator[_Candidates]:
    """Yield a word's lattice. Consecutive unrepeated letters are unambiguous and share a step."""
    literal = ""
    for char, run in groupby(word):
        run_length = len(list(run))
        if run_length == 1 and char.isalpha():
            literal += char
            continue
        if literal:
            yield [(literal, 0.0)]
        literal = ""
        yield _decoding_candidates(char, run_length)
    if literal:
        yield [(literal, 0.0)]


def _spaced_lattice(stretch: str) -> Iterator[_Candidates]:
    """Yield the lattice for a span of spaced-out characters.

    Separators and repeated characters may be deleted. The most common separator is the cheapest
    separator to delete.
    """
    steps = re.findall(f"({_GAP})?({_SINGLE})", stretch)
    most_common_gap = mode(gap for gap, _ in steps[1:])
    for char, run in groupby(steps, key=lambda step: step[1]):
        gaps, candidates = [gap for gap, _ in run], _decoding_candidates(char, 1)
        min_cost = min(cost for _, cost in candidates)
        for idx, gap in enumerate(gaps):
            join_cost = _GAP_COST + _CLASS_COST * (gap != most_common_gap)
            separated = [(gap + candidate, cost) for candidate, cost in candidates]
            joined = [(candidate, cost + join_cost) for candidate, cost in candidates]
            dropped = (
                [("", min_cost + join_cost + _REPEAT_COST / (len(gaps) - 1))]
                if idx
                else []
            )
            yield separated + joined + dropped


def _word_cost(word: str, costs: memoryview) -> float:
    total, state = 0.0, _BOUNDARY
    for symbol in (*map(_encode_char, word), _BOUNDARY):
        total += costs[state * _SYMBOLS + symbol]
        state = symbol and (state * _SYMBOLS + symbol) % _NUM_STATES
    return total


def _viterbi(lattice: Iterator[_Candidates], costs: memoryview) -> str:
    """Decode the lowest-cost path. States encode the last three symbols; paths are linked lists."""
    best = {_BOUNDARY: (0.0, None)}
    for candidates in lattice:
        next_best = {}
        for candidate, channel_cost in candidates:
            symbols = [_encode_char(char) for char in candidate]
            for state, (cost, path) in best.items():
                cost += channel_cost
                for symbol in symbols:
                    cost += costs[state * _SYMBOLS + symbol]
                    state = symbol and (state * _SYMBOLS + symbol) % _NUM_STATES
                if state not in next_best or cost < next_best[state][0]:
                    next_best[state] = cost, (candidate, path)
        best = next_best
    final_state = min(
        best, key=lambda state: best[state][0] + costs[state * _SYMBOLS + _BOUNDARY]
    )
    candidates, path = [], best[final_state][1]
    while path:
        candidate, path = path
        candidates.append(candidate)
    return "".join(reversed(candidates))
