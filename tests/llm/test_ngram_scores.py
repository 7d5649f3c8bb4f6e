import math
import random
from collections import Counter

import pytest

from kerbflow.llm.ngram_scores import BackoffConfig, score_documents
from tests.compare import assert_same_rows, collect_dicts
from tests.llm.corpora import (
    documents,
    generate_edge_case_texts,
    add_conflicting_columns,
)
from tests.llm.plain import plain_words


def count_ngrams(text, order: int) -> Counter:
    words = plain_words(text)
    spans = ((i, i + n) for n in range(1, order + 1) for i in range(len(words) - n + 1))
    return Counter(tuple(words[start:end]) for start, end in spans) + Counter(
        {(): len(words)}
    )


def compute_expected_scores(rows, training, model: BackoffConfig) -> list[dict]:
    totals, results = Counter(), []
    for _, text in rows if training is None else training:
        totals.update(count_ngrams(text, model.order))
    for doc_id, text in rows:
        held_out = count_ngrams(text, model.order) if training is None else Counter()
        words = plain_words(text)
        log_score = 0.0
        matched = [0] * (model.order + 1)
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - model.order, 0) : end])
            while len(ngram) > 1 and totals[ngram] == held_out[ngram]:
                ngram = ngram[1:]
                log_score = log_score + math.log(model.backoff)
            count = totals[ngram] - held_out[ngram]
            context_count = totals[ngram[:-1]] - held_out[ngram[:-1]]
            is_unigram = len(ngram) == 1
            log_score += math.log((count + is_unigram) / (context_count + is_unigram))
            matched[len(ngram) if count else 0] += 1
        results.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "log_score": log_score,
                "matched": matched,
                "perplexity": math.exp(-log_score / len(words)) if words else None,
            }
        )
    return results


def generate_skewed_corpus(seed: int, num_docs: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            doc_id,
            " ".join(
                f"W{int(rng.paretovariate(0.7))}," for _ in range(rng.randrange(60))
            ),
        )
        for doc_id in range(num_docs)
    ]


@pytest.mark.parametrize(
    "model", [BackoffConfig(), BackoffConfig(order=5, backoff=0.25)]
)
def test_leave_one_out_scores_match_reference(spark, model):
    rows = (
        generate_skewed_corpus(1, 200)
        + generate_edge_case_texts(20_000)
        + [(300 + n, "a copy of a copy") for n in range(90)]
    )
    docs_df = add_conflicting_columns(documents(spark, rows))
    scores_df = score_documents(docs_df, model=model, block_bytes=30_000)
    assert_same_rows(scores_df, compute_expected_scores(rows, None, model))


@pytest.mark.parametrize(
    "training", [generate_skewed_corpus(2, 300), []], ids=["some", "none"]
)
def test_scores_with_separate_training_corpus(spark, training):
    rows = generate_skewed_corpus(3, 20) + [(50, None)]
    scores_df = score_documents(
        documents(spark, rows), documents(spark, training), block_bytes=9000
    )
    assert_same_rows(
        scores_df, compute_expected_scores(rows, training, BackoffConfig())
    )


def test_score_matches_manual_calculation(spark):
    training_df = documents(spark, [(1, "a b c"), (2, "a b d"), (3, "c e")])
    (scored,) = collect_dicts(
        score_documents(documents(spark, [(9, "A b c e z")]), training_df)
    )
    word_scores = [3 / 9, 2 / 2, 1 / 2, 0.4 * 1 / 2, 0.4 * 0.4 * 1 / 9]
    assert scored["log_score"] == pytest.approx(math.log(math.prod(word_scores)))
    assert scored["matched"] == [1, 1, 2, 1]
