import random
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbflow.llm.sharding import hilbert_index, shard_documents, write_shards
from kerbflow.sinks.output import OutputFolder
from tests.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_edge_case_texts,
    generate_text,
    add_conflicting_columns,
)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 4), (4, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_balanced_hilbert_ranges_regardless_of_input_order(spark):
    rng = random.Random(7)
    sources = ["hot"] * 5 + ["a", "b", "", None]
    rows = [
        (
            doc_id,
            generate_text(rng, rng.randrange(50)),
            rng.choice(["en", "de", None]),
            rng.choice(sources),
        )
        for doc_id in range(300)
    ]
    rows += (
        generate_edge_case_texts()
        + [(400 + n, "copy", "en", "hot") for n in range(150)]
        + [rows[0]] * 70
    )
    docs_df = add_conflicting_columns(documents(spark, rows), "shard")
    sharded = collect_dicts(shard_documents(docs_df, run_bytes=5000))
    assert_conflicting_columns_unchanged(sharded)
    input_columns = ("doc_id", "text", "lang", "source")
    assert_same_rows(
        [{n: row[n] for n in input_columns} for row in sharded],
        collect_dicts(docs_df.select(*input_columns)),
    )

    slots_by_shard = defaultdict(list)
    sharded.sort(key=lambda row: (row["shard"], row["slot"]))
    for row in sharded:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert list(slots_by_shard) == list(range(16))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert {len(slots) for slots in slots_by_shard.values()} == {
        len(rows) // 16,
        len(rows) // 16 + 1,
    }
    assert (np.diff([row["curve_index"] for row in sharded]) >= 0).all()
    assert_same_rows(shard_documents(docs_df.orderBy(F.desc("text"))), sharded)


def test_filter_on_any_dimension_prunes_most_shards(spark, output_dir):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "'x' AS text", "id % 64 AS year", "pow(1.3, id div 64) AS score"
    )
    sharded_df = shard_documents(grid_df, ["year", "score"], bits=4)
    assert write_shards(sharded_df, OutputFolder(spark, output_dir)).count() == 4096
    shards = [
        pq.read_table(path).to_pydict()
        for path in Path(output_dir).glob("shards/shard=*")
    ]
    for column, value in (("year", 20), ("score", 1.3**40)):
        assert (
            sum(min(shard[column]) <= value <= max(shard[column]) for shard in shards)
            == 4
        )


def test_assigns_separate_shards_when_fewer_rows_than_shards(spark):
    sharded_df = shard_documents(documents(spark, [(1, None), (2, "")]), ["lang"])
    assert collect_sorted_tuples(sharded_df.select("shard", "slot")) == [(0, 0), (8, 0)]
