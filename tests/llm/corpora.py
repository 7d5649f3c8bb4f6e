"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zé ñu".split()
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"block bucket component_id count fact fate hash hits key KNOWN line lines measures".split(),
    *"options page rank row run salt size version a.b".split(),
)

TextRow = tuple[int | None, str | None]


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = words(rng, 1)[0]
    return " ".join(tokens)


def generate_edge_case_texts(long_text_words: int = 200_000) -> list[TextRow]:
    """Generate rows with nulls, blanks, very long texts and words, unusual characters and duplicates."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 40)
    null_id_text = generate_text(rng, 40)
    return [
        (9000, None),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n\v\f "),
        (9004, "One"),
        (9005, "ONE"),
        (9006, "\n".join(generate_text(rng, 50) for _ in range(long_text_words // 50))),
        (9007, "x" * 3000 + " " + "yz" * 40),
        (
            9008,
            "naïve\u00a0café \u2003 日本語\u3000 🙂  a\x00b\x1c it's <|endoftext|> Éa\r\nend \n",
        ),
        (9009, duplicate_text),
        (9009, duplicate_text),
        (None, null_id_text),
        (None, null_id_text),
        (None, None),
        (-(2**63), generate_text(rng, 30)),
        (2**63 - 1, generate_text(rng, 30)),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows with optional language and source."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    for record in records:
        record["n_chars"] = None if record["text"] is None else len(record["text"])
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(3)


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_unchanged(rows: list[dict]) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
