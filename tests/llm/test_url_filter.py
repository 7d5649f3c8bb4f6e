import pytest
from pyspark.sql import functions as F

from kerbflow.llm.bloom import cascade_contains, build_cascade, fingerprint
from kerbflow.llm.queries import URL_RULES
from kerbflow.llm.url_filter import apply_url_rules, build_host_blocklist
from tests.compare import get_physical_plan, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    add_conflicting_columns,
)

RULE_SCHEMA = "host string, path string, verdict string"
# Synthetic test cases: (URL, host, path, rule, verdict).
CASES = [
    ("http://a.com/x", "a.com", "/x", "com/", "allow"),
    ("http://a.com", "a.com", "", None, "allow"),
    (
        "HTTP://My.EXAMPLE.com/en/1?q=/x#y",
        "my.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/en/", "example.com", "/en/", "example.com/en/", "block"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    (
        "http://m.www.example.com/en/2",
        "m.www.example.com",
        "/en/2",
        "www.example.com/en/",
        "allow",
    ),
    ("x://net/fr/\nà", "net", "/fr/\nà", "net/fr/", "block"),
    ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
    ("http://a.net?/es/", "a.net", "", None, "allow"),
    ("a://b.org/http://c.net/es/", "b.org", "/http://c.net/es/", None, "allow"),
    ("http://listed.org/", "listed.org", "/", None, "block"),
    ("http://deep.sub.listed.org", "deep.sub.listed.org", "", None, "block"),
    ("http://unlisted.org/", "unlisted.org", "/", None, "allow"),
    ("http://listed.com/", "listed.com", "/", "com/", "allow"),
    (
        f"http://{'a.' * 50_000}net/es/",
        f"{'a.' * 50_000}net",
        "/es/",
        "net/es/",
        "block",
    ),
    ("file:///es/", "", "/es/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def make_hosts_df(spark, *hosts):
    return make_pages_df(spark, hosts).toDF("host")


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    pages_df = add_conflicting_columns(
        make_pages_df(spark, [case[0] for case in CASES * 2]), "host", "verdict"
    )
    blocklist_df = make_hosts_df(
        spark, "LISTED.org", "listed.org", "listed.com", "", None
    )
    result_df = apply_url_rules(pages_df, spark.sql(URL_RULES), blocklist_df)
    assert "Join" not in get_physical_plan(result_df)
    rows = collect_dicts(result_df)
    assert [
        (r["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in rows
    ] == CASES * 2
    assert_conflicting_columns_unchanged(rows)


def test_blocklist_split_across_cascades_returns_same_verdicts(spark):
    host = F.concat(F.lit("site"), "id", F.lit(".org")).alias("host")
    blocklist_df = (
        spark.range(0, 3000, 3).select(host).union(make_hosts_df(spark, "listed.org"))
    )
    expected = {f"s://site{n}.org/": "allow" if n % 3 else "block" for n in range(3000)}
    expected |= {case[0]: case[-1] for case in CASES}
    result_df = apply_url_rules(
        make_pages_df(spark, expected),
        spark.sql(URL_RULES),
        blocklist_df,
        max_bytes=3000,
    )
    assert "Join" not in get_physical_plan(result_df)
    assert dict(result_df.select("url", "verdict").collect()) == expected


def test_tie_break_prefers_longer_host_then_block_verdict(spark):
    rules = [
        ("a.org", "/", "allow"),
        ("org", "/xy", "block"),
        ("b.org", None, "allow"),
        ("b.org", "", "block"),
        (None, "/", "block"),
        ("c.org", "/", None),
    ]
    pages_df = make_pages_df(spark, ["s://a.org/xy", "s://b.org", "s://c.org/"])
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), make_hosts_df(spark)
    )
    assert collect_sorted_tuples(result_df.select("host", "rule", "verdict")) == [
        ("a.org", "a.org/", "allow"),
        ("b.org", "b.org", "block"),
        ("c.org", None, "allow"),
    ]


def test_empty_rules_and_blocklist_allow_all_urls(spark):
    pages_df = make_pages_df(spark, ["s://a.org/"])
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame([], RULE_SCHEMA), make_hosts_df(spark)
    )
    assert collect_sorted_tuples(result_df.select("rule", "verdict")) == [
        (None, "allow")
    ]


def test_host_blocklist_matches_whole_words_only(spark):
    pages_df = make_pages_df(
        spark, ["s://big-Casino7.example/", "s://roads.example/ads", None] * 2
    )
    assert collect_sorted_tuples(build_host_blocklist(pages_df)) == [
        ("big-casino7.example",)
    ]


def test_bloom_cascade_is_exact_over_universe_and_smaller_than_keys(spark):
    key = fingerprint(F.col("id").cast("string")).alias("key")
    universe_df = spark.range(60_000).select("id", key)
    members_df = spark.range(0, 70_000, 14).select(key)
    cascade = build_cascade(members_df, universe_df)
    assert len(cascade.value) >= 3
    assert sum(level.words.nbytes for level in cascade.value) < 2 * members_df.count()
    matched_df = universe_df.where(cascade_contains(cascade, F.array("key"))[0]).select(
        "id"
    )
    assert collect_sorted_tuples(matched_df) == [
        (number,) for number in range(0, 60_000, 14)
    ]
    with pytest.raises(ValueError, match="in parts"):
        build_cascade(members_df, universe_df, max_bytes=1000)
