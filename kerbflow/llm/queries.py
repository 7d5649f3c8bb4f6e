"""Queries on a data directory's ``documents``, ``pages``, ``benchmark`` and ``labels`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm.decontamination import flag_contaminated
from kerbflow.llm.html_text import with_main_text
from kerbflow.llm.line_dedup import remove_copied_blocks
from kerbflow.llm.near_dedup import SimilarityConfig, group_near_duplicates
from kerbflow.llm.ngram_scores import score_documents
from kerbflow.llm.quality import METRIC_COLUMNS, apply_quality_rules
from kerbflow.llm.sharding import shard_documents, write_shards
from kerbflow.llm.tables import read_corpus_table, default_tokenizer
from kerbflow.llm.toxicity import fit_toxicity, score_toxicity
from kerbflow.llm.url_filter import apply_url_rules, build_host_blocklist
from kerbflow.sinks.output import OutputFolder

URL_RULES = """
    VALUES ('com', '/', 'allow'),
           ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'),
           ('net', '/fr/', 'block') AS rules (host, path, verdict)
"""


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Group documents with at least 80% shingle similarity and mark each group's first as kept."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words)
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its hostname."""
    pages = read_corpus_table(spark, data_dir, "pages")
    classified = apply_url_rules(
        pages, spark.sql(URL_RULES), build_host_blocklist(pages)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain at least 80% of a benchmark item's 5-word shingles."""
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    flagged = flag_contaminated(read_corpus_table(spark, data_dir), benchmark_items)
    return flagged.select("doc_id", "contaminated", "n_items", "containment")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag short, repetitive or mostly boilerplate documents."""
    assessed = apply_quality_rules(read_corpus_table(spark, data_dir))
    return assessed.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the blocks of lines that each document shares with an earlier one."""
    cleaned = remove_copied_blocks(read_corpus_table(spark, data_dir))
    n_blocks = F.size("copied_blocks").cast("long").alias("n_copied_blocks")
    return cleaned.select("doc_id", "text", "n_removed_lines", n_blocks)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a leave-one-out trigram model."""
    scores = score_documents(read_corpus_table(spark, data_dir))
    names = ("n_unseen", "n_unigrams", "n_bigrams", "n_trigrams")
    match_counts = (
        F.col("matched")[length].alias(name) for length, name in enumerate(names)
    )
    return scores.select("doc_id", "n_words", "log_score", "perplexity", *match_counts)


def hilbert_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 16
) -> DataFrame:
    """Write shards clustered by language, source and length, and return the shard assignments."""
    sharded = shard_documents(read_corpus_table(spark, data_dir), shards=shards)
    text = F.coalesce(F.col("text"), F.lit(""))
    return write_shards(sharded, OutputFolder.of(spark, output_dir)).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
