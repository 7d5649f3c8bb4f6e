"""Tests for the LLM queries on full sample tables and empty tables."""

import html
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from kerbflow.catalog import get_module_jobs
from kerbflow.definitions import load_sql, has_definition
from kerbflow.llm import queries
from tests.compare import assert_same_rows, collect_dicts, run_sql

QUERIES = get_module_jobs(queries)
TABLES = ("documents", "pages", "benchmark", "labels")


def table(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("name", [*filter(has_definition, QUERIES)])
def test_query_matches_sql_definition(spark, sample_dir, name):
    assert_same_rows(
        QUERIES[name](spark, sample_dir), run_sql(sample_dir, load_sql(name))
    )


def test_line_deduplication_removes_exactly_the_duplicate_blocks(spark, sample_dir):
    cleaned_df = queries.deduplicated_lines(spark, sample_dir).drop("n_copied_blocks")
    assert_same_rows(
        cleaned_df, run_sql(sample_dir, load_sql("texts_without_copied_blocks"))
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, sample_dir, tmp_path, name):
    for filename in (f"{table_name}.parquet" for table_name in TABLES):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{filename}").empty_table(),
            tmp_path / filename,
        )
    assert collect_dicts(QUERIES[name](spark, str(tmp_path))) == []


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores = {
        row["doc_id"]: row
        for row in collect_dicts(queries.toxicity_scores(spark, str(data_dir)))
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    held_out = [
        row for row in table(data_dir, "labels") if scores[row["doc_id"]]["held_out"]
    ]
    labels = np.array([row["toxic"] for row in held_out])
    predicted = np.array([scores[row["doc_id"]]["predicted"] for row in held_out])
    assert labels[predicted == 1].mean() > 0.9 and predicted[labels == 1].mean() > 0.9


def test_shard_manifest_has_correct_sizes_and_checksums(spark, sample_dir, output_dir):
    manifest_df = queries.hilbert_shards(spark, sample_dir, output_dir)
    texts = {
        row["doc_id"]: row["text"].encode() for row in table(sample_dir, "documents")
    }
    expected = [
        {"doc_id": doc_id, "size": len(text) + 1, "text_crc32": zlib.crc32(text)}
        for doc_id, text in texts.items()
    ]
    assert_same_rows(manifest_df.select(*expected[0]), expected)
    assert len(list(Path(output_dir).glob("shards/shard=*"))) == 16


def test_page_texts_extracts_only_article_text(spark, sample_dir):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(text).split()) for text in blocks))
        )

    expected = [
        {"page_id": row["page_id"], "text": extract_article(row["html"])}
        for row in table(sample_dir, "pages")
    ]
    assert_same_rows(
        queries.page_texts(spark, sample_dir).select("page_id", "text"), expected
    )
