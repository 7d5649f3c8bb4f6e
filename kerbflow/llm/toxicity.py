"""Supervised toxicity scoring over deobfuscated text.

A single insult makes a text toxic regardless of its length, so the model is a noisy-OR over cues:
words and word prefixes, each with a probability of making a text toxic on its own. A logistic
regression maps the maximum, sum and density of a text's cue probabilities to the final score.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.llm.arrays import (
    Ragged,
    lookup_sorted,
    build_hash_prefilter,
    row_value_counts,
)
from kerbflow.llm.batches import broadcast, iter_chunks, select_id_and_text, map_chunks
from kerbflow.llm.deobfuscation import (
    fit_character_costs,
    make_word_rejoiner,
    make_deobfuscator,
)
from kerbflow.llm.words import tokenize_alphanumeric
from kerbflow.operators.reuse import checkpointed

MAX_EXAMPLES = 20_000
MAX_CUES = 4096

_STEM_BYTES = (4, 5, 6, 7)
# Smoothing pseudo-count: the number of extra non-toxic occurrences assumed for each cue.
_WILSON_Z = 1.5
# The noisy-OR leak probability (toxic without any cue), and the minimum probability to keep a cue.
_UNEXPLAINED, _MIN_CHANCE = 0.01, 0.05
_EM_STEPS, _NEWTON_STEPS, _RIDGE = 4, 25, 0.1
_PRIOR_WEIGHTS = np.array([-2.0, 0.0, 0.0, 0.0])


class ToxicityModel(NamedTuple):
    """Character model costs, sorted cue hashes, cue probabilities and regression weights.

    ``words`` holds the sorted training words that contain a cue. These are detected even when they
    are split into fragments.
    """

    costs: np.ndarray
    cues: np.ndarray
    chances: np.ndarray
    weights: np.ndarray
    words: tuple[bytes, ...] = ()


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit the model on ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1) for some documents.

    The character model is fitted on all documents. The classifier is fitted on at most
    ``max_examples`` labelled ones, sampled by id hash; at most ``MAX_CUES`` bits and a few numbers
    per example are collected to the driver. Null ids and labels are ignored. Identical texts are
    deduplicated and count as toxic if any label is. With no examples, every text scores below 0.5.
    """
    texts = select_id_and_text(docs)
    costs = fit_character_costs(texts)
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).dropna()
    toxic = F.max("toxic").alias("toxic")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(toxic)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    deduplicated = (
        texts.join(F.broadcast(sampled_labels), "doc_id").groupBy("text").agg(toxic)
    )
    examples = checkpointed(deobfuscate_texts(deduplicated, costs))

    cues = _select_candidate_cues(examples)
    cue_bitmaps = map_chunks(
        examples, partial(_cue_bits, cues), "toxic int, bits binary"
    ).toArrow()
    cue_probs = _fit_noisy_or(cue_bitmaps, len(cues))
    cues, cue_probs = (
        cues[cue_probs >= _MIN_CHANCE],
        cue_probs[cue_probs >= _MIN_CHANCE],
    )

    words_df = map_chunks(examples, partial(_cue_words, cues), "word binary").distinct()
    words = tuple(sorted(words_df.toArrow()["word"].to_pylist()))

    def extract_features(chunk: pa.RecordBatch) -> dict:
        features = _regression_features(
            cues, cue_probs, make_word_rejoiner(costs, words)(chunk["text"])
        )
        return {"toxic": chunk["toxic"], "signals": features.tolist()}

    feature_rows = map_chunks(
        examples, extract_features, "toxic int, signals array<double>"
    ).collect()
    return ToxicityModel(
        costs, cues, cue_probs, _fit_logistic_regression(sorted(feature_rows)), words
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its full text.

    Null and empty texts get the same score as any text without a cue. Null ids and duplicate rows
    are scored as usual. Other columns aren't read.
    """
    costs, cues, cue_probs, weights, words = model

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        scores = _sigmoid(
            _regression_features(
                cues, cue_probs, make_word_rejoiner(costs, words)(chunk["text"])
            )
            @ weights
        )
        return {"doc_id": chunk["doc_id"], "score": scores}

    return _map_deobfuscated(
        select_id_and_text(docs), costs, score_chunk, "doc_id long, score double"
    )


def deobfuscate_texts(docs: DataFrame, costs: np.ndarray) -> DataFrame:
    """Lowercase and deobfuscate the ``text`` column. Nulls become empty strings."""
    return _map_deobfuscated(docs, costs, lambda chunk: chunk, docs.schema)


def _map_deobfuscated(
    docs: DataFrame,
    costs: np.ndarray,
    transform_chunk: Callable,
    schema: StructType | str,
) -> DataFrame:
    broadcast_costs = broadcast(docs.sparkSession, costs)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deobfuscate = make_deobfuscator(broadcast_costs.value)
        for chunk in iter_chunks(batches):
            text_index = chunk.schema.get_field_index("text")
            deobfuscated = chunk.set_column(
                text_index, "text", deobfuscate(chunk[text_index])
            )
            yield pa.record_batch(transform_chunk(deobfuscated))

    return docs.mapInArrow(process_partition, schema)


def _hash_features(texts: pa.Array) -> Ragged:
    """Return each word's hash followed by the hashes of its prefixes."""
    words = tokenize_alphanumeric(texts)
    stems = (
        words._replace(lengths=words.lengths.clip(max=size)) for size in _STEM_BYTES
    )
    columns = [words.hashes().values]
    for size, stem in zip(_STEM_BYTES, stems):
        columns.append(
            np.where(words.lengths >= size, ~stem.hashes().values, columns[0])
        )
    return Ragged(np.stack(columns, axis=1).ravel(), words.offsets * len(columns))


def _select_candidate_cues(examples: DataFrame) -> np.ndarray:
    """Select the features most associated with toxicity, ranked by Wilson score lower bound."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = []
            for chunk in iter_chunks([batch]):
                features = row_value_counts(_hash_features(chunk["text"]))[0]
                toxic = np.repeat(chunk["toxic"].to_numpy(), features.sizes)
                tables.append(
                    pa.table(
                        {"feature": features.values.view(np.int64), "toxic": toxic}
                    )
                )
            groups = pa.concat_tables(tables).group_by("feature", use_threads=False)
            yield from groups.aggregate(
                [("toxic", "sum"), ("toxic", "count")]
            ).to_batches()

    counts = examples.mapInArrow(
        count_features, "feature long, toxic_sum long, toxic_count long"
    )
    n_toxic = F.sum("toxic_sum")
    n_total = F.sum("toxic_count")
    lower_bound = (
        n_toxic + 2 - 2 * F.sqrt(n_toxic * (n_total - n_toxic) / n_total + 1)
    ) / (n_total + 4)
    scored = counts.groupBy("feature").agg(
        lower_bound.alias("bound"), n_toxic.alias("hits")
    )
    top_features = (
        scored.where("hits > 1").orderBy(F.desc("bound"), "feature").limit(MAX_CUES)
    )
    return np.sort(
        np.array([row["feature"] for row in top_features.collect()], np.int64).view(
            np.uint64
        )
    )


def _cue_bits(cues: np.ndarray, chunk: pa.RecordBatch) -> dict:
    features = row_value_counts(_hash_features(chunk["text"]))[0]
    bits = np.zeros((features.n_rows, len(cues) + 1), bool)
    bits[
        features.owners(),
        lookup_sorted(cues, np.arange(1, len(cues) + 1), features.values),
    ] = True
    return {
        "toxic": chunk["toxic"],
        "bits": [np.packbits(row[1:]).tobytes() for row in bits],
    }


def _cue_words(cues: np.ndarray, chunk: pa.RecordBatch) -> dict:
    words = tokenize_alphanumeric(chunk["text"])
    is_cue = lookup_sorted(
        cues, np.ones(len(cues), bool), _hash_features(chunk["text"]).values
    )
    indices = np.flatnonzero(is_cue) // (1 + len(_STEM_BYTES))
    spans = zip(words.starts[indices], words.starts[indices] + words.lengths[indices])
    return {
        "word": pa.array({words.data[start:end] for start, end in spans}, pa.binary())
    }


def _fit_noisy_or(examples: pa.Table, n_cues: int) -> np.ndarray:
    """Estimate each cue's probability by expectation maximisation.

    Responsibility for a toxic text is shared among its cues. A word that only co-occurs with an
    insult gets less with each iteration. Early stopping preserves insults that rarely occur alone.
    """
    doc_freq, toxic_doc_cues = np.zeros(n_cues), []
    for example in examples.sort_by("bits").to_pylist():
        cue_indices = np.flatnonzero(
            np.unpackbits(np.frombuffer(example["bits"], np.uint8))
        )
        doc_freq[cue_indices] += 1
        if example["toxic"] > 0:
            toxic_doc_cues.append(cue_indices.astype(np.int16))
    doc_indices = np.repeat(
        np.arange(len(toxic_doc_cues)),
        [len(cue_indices) for cue_indices in toxic_doc_cues] or 0,
    )
    cues = np.concatenate([np.zeros(0, np.int16), *toxic_doc_cues])
    cue_probs = np.bincount(cues, minlength=n_cues) / (doc_freq + _WILSON_Z)
    for _ in range(_EM_STEPS):
        non_toxic_probs = np.exp(
            np.bincount(doc_indices, np.log1p(-cue_probs)[cues])
        ) * (1 - _UNEXPLAINED)
        responsibilities = np.bincount(
            cues, cue_probs[cues] / (1 - non_toxic_probs[doc_indices]), n_cues
        )
        cue_probs = responsibilities / (doc_freq + _WILSON_Z)
    return cue_probs


def _regression_features(
    cues: np.ndarray, cue_probs: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Build per-text features: intercept, then max, log sum and log density of cue probability."""
    features = _hash_features(texts)
    hashes_per_word = 1 + len(_STEM_BYTES)
    feature_probs = np.zeros(len(features.values))
    candidates = build_hash_prefilter(cues)(features.values)
    feature_probs[candidates] = lookup_sorted(
        cues, cue_probs, features.values[candidates]
    )
    word_indices = np.unique(np.flatnonzero(feature_probs) // hashes_per_word)
    word_probs = feature_probs.reshape(-1, hashes_per_word)[word_indices].max(axis=1)
    doc_indices = (
        np.searchsorted(features.offsets, word_indices * hashes_per_word, "right") - 1
    )
    max_prob = np.zeros(len(texts))
    prob_sum = np.bincount(doc_indices, word_probs, len(texts))
    np.maximum.at(max_prob, doc_indices, word_probs)
    density_pct = 100 * prob_sum / np.maximum(features.sizes / hashes_per_word, 1)
    return np.stack(
        [np.ones(len(texts)), max_prob, np.log1p(prob_sum), np.log1p(density_pct)],
        axis=1,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(examples: list[Row]) -> np.ndarray:
    """Fit the weights by Newton's method, with L2 regularisation towards ``_PRIOR_WEIGHTS``."""
    features = np.array([row["signals"] for row in examples]).reshape(
        -1, len(_PRIOR_WEIGHTS)
    )
    labels = np.array([row["toxic"] > 0 for row in examples])
    weights = np.zeros(len(_PRIOR_WEIGHTS))
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ weights)
        gradient = features.T @ (scores - labels) + _RIDGE * (weights - _PRIOR_WEIGHTS)
        hessian = (features.T * scores * (1 - scores)) @ features + _RIDGE * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights
