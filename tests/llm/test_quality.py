import random
import re
from collections import Counter, defaultdict

import pytest

from kerbflow.llm import joins
from kerbflow.llm.quality import QualityThresholds, apply_quality_rules
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_edge_case_texts,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.plain import WORD_PATTERN

LIMITS = QualityThresholds(max_holders=20, max_host_percent=10, min_holders=4)


def measures(text: str) -> dict:
    words = WORD_PATTERN.findall(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def compute_expected_quality(rows) -> list[dict]:
    def normalize_line(line):
        return re.sub("[0-9]+", "0", " ".join(WORD_PATTERN.findall(line.lower())))

    texts_by_host_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    results = []
    for _, text, _, host in rows:
        for line in filter(None, map(normalize_line, (text or "").split("\n"))):
            texts_by_host_line[host, line].add(text)
            texts_by_host[host].add(text)
    boilerplate = {
        (host, line)
        for (host, line), texts in texts_by_host_line.items()
        if len(texts) > 20
        or (len(texts) >= 4 and 10 * len(texts) > len(texts_by_host[host]))
    }
    for doc_id, text, _, host in rows:
        lines, metrics = (text or "").split("\n"), measures(text or "")
        retained_lines = [
            line for line in lines if (host, normalize_line(line)) not in boilerplate
        ]
        n_retained_words = len(WORD_PATTERN.findall("\n".join(retained_lines)))
        results.append(
            {
                "doc_id": doc_id,
                "text": text and "\n".join(retained_lines),
                **metrics,
                "n_removed_lines": len(lines) - len(retained_lines),
                "n_removed_words": metrics["n_words"] - n_retained_words,
                "kept": not metrics["base_failed"]
                and n_retained_words >= 20
                and 2 * n_retained_words >= metrics["n_words"],
            }
        )
    return results


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_quality_results_match_reference(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(5)
    common_lines = [generate_text(rng, rng.randint(3, 30)) for _ in range(25)]

    def generate_line() -> str:
        common_line = common_lines[min(int(rng.expovariate(0.2)), 24)]
        noisy_line = f" {common_line.upper()}\t{rng.randrange(999)}\r".replace(
            " ", "  "
        )
        return rng.choice(
            [
                common_line,
                noisy_line,
                "",
                "<a> #1 & $2 | 3%*",
                "ha " * rng.randint(7, 12),
            ]
        )

    rows = []
    for doc_id in range(400):
        lines = [generate_line() for _ in range(rng.randrange(5))] + [
            generate_text(rng, rng.randrange(70))
        ]
        rng.shuffle(lines)
        rows.append(
            (doc_id, "\n".join(lines), "en", rng.choice(["hot"] * 6 + ["a", "", None]))
        )
    rows += [
        (doc_id, text, None, "a") for doc_id, text in generate_edge_case_texts(50_000)
    ]
    rows += [(500, f"{generate_text(rng, 20_000)} " * 2, None, None)]
    docs_df = add_conflicting_columns(documents(spark, rows), "kept")
    actual = collect_dicts(apply_quality_rules(docs_df, limits=LIMITS))
    expected = compute_expected_quality(rows)
    assert (
        len({(r["base_failed"], r["kept"], r["n_removed_lines"] > 0) for r in expected})
        == 5
    )
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert_conflicting_columns_unchanged(actual)


def test_boilerplate_detection_counts_distinct_texts_per_host(spark):
    rng = random.Random(6)
    duplicate_text = generate_text(rng, 30)
    footer = "all rights reserved"
    rows = [(doc_id, duplicate_text, "en", "copies") for doc_id in range(150)]
    rows += [
        (200 + n, f"{generate_text(rng, 30)}\n{footer}", "en", "site") for n in range(5)
    ]
    rows += [
        (300 + n, f"{generate_text(rng, 30)}\n{footer}", "en", "other")
        for n in range(4)
    ]
    result_df = apply_quality_rules(documents(spark, rows))
    assert collect_sorted_tuples(
        result_df.select("source", "kept", "n_removed_lines").distinct()
    ) == [
        ("copies", True, 0),
        ("other", True, 0),
        ("site", True, 1),
    ]
    plan = get_physical_plan(result_df.where("kept"))
    assert not re.search("Python|Pandas|MapInArrow", plan)
    assert plan.count("regexp_extract_all") == 1
