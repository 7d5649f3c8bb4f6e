"""URL filtering with allow/block rules and a blocklist, without joining the corpus to either.

Each URL has one candidate key per entry shape (kind, host label count and path length): a host
suffix plus a path prefix. The candidate keys of the whole corpus form the universe of a Bloom
filter cascade over the entries, so each task finds its URLs' matches without false positives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.bloom import MAX_CASCADE_BYTES, fingerprint, with_membership_flags
from kerbflow.llm.joins import unique_column_name
from kerbflow.operators.reuse import checkpointed

# Hostname keywords that indicate adult, gambling, drug, advertising and spam sites.
BLOCKLIST_KEYWORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "poker"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam", "warez"),
)
MAX_SHAPES = 10_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SHAPE_SCHEMA = "struct<kind: string, labels: int, path_length: int>"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _lower_case(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def build_host_blocklist(
    pages: DataFrame, keywords: Sequence[str] = BLOCKLIST_KEYWORDS
) -> DataFrame:
    """Return each distinct ``host`` in the corpus that contains a keyword as a whole word."""
    hosts = pages.select(url_host(F.col("url")).alias("host"))
    return hosts.where(
        F.arrays_overlap(F.split("host", "[^a-z]+"), F.lit(list(keywords)))
    ).distinct()


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule`` and ``verdict`` columns for each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its
    host and all subdomains if its path is a prefix of the URL's. The longest match wins; ties go
    to the longer host, then to ``block``. If no rule matches, a URL is blocked when
    ``blocked_hosts`` lists its host or a parent domain. The lists can be of any size: each task
    receives at most ``max_bytes`` of filters.

    A null URL, or one without ``://``, has an empty host and path, and is allowed. A rule without
    a path matches every path. Entries without a host, or with any other verdict, are ignored.
    Duplicate entries have no effect, and duplicate pages are preserved.
    """
    entries = _build_rule_entries(rules, blocked_hosts)
    parsed = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    candidates_col = unique_column_name(pages, "options")
    hits_col = unique_column_name(pages, "hits")
    parsed = parsed.withColumn(
        candidates_col, F.transform(_collect_rule_shapes(entries), _candidate_entry)
    )
    entry_keys = entries.select(_entry_fingerprint(F.struct("*")).alias("key"))
    probed = with_membership_flags(
        parsed,
        hits_col,
        F.transform(candidates_col, _entry_fingerprint),
        entry_keys,
        max_bytes,
    )

    matches = F.filter(candidates_col, lambda _, index: F.get(hits_col, index))
    ranked = F.transform(
        F.filter(matches, lambda entry: entry["kind"] != "listed"),
        lambda entry: F.struct(
            F.length(F.concat(entry["host"], entry["path"])).alias("length"),
            F.length(entry["host"]).alias("host_length"),
            entry["kind"].alias("verdict"),
            F.concat(entry["host"], entry["path"]).alias("rule"),
        ),
    )
    best_match = F.array_max(ranked)
    blocklist_verdict = F.when(F.array_contains(hits_col, True), "block").otherwise(
        "allow"
    )
    verdict = F.coalesce(best_match["verdict"], blocklist_verdict)
    return probed.withColumns({"rule": best_match["rule"], "verdict": verdict}).drop(
        candidates_col, hits_col
    )


def _url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))


def _lower_case(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _build_rule_entries(rules: DataFrame, blocked_hosts: DataFrame) -> DataFrame:
    valid_rules = rules.where(F.col("verdict").isin("allow", "block")).select(
        "verdict", "host", "path"
    )
    blocklist_entries = blocked_hosts.select(F.lit("listed"), "host", F.lit(""))
    entries = valid_rules.union(blocklist_entries).where("host != ''")
    return checkpointed(
        entries.select(
            F.col("verdict").alias("kind"),
            _lower_case(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
    )


def _collect_rule_shapes(entries: DataFrame) -> Column:
    """Collect the distinct (kind, host label count, path length) shapes into a constant array."""
    shape = F.struct("kind", F.size(F.split("host", r"\.")), F.length("path")).cast(
        _SHAPE_SCHEMA
    )
    shapes = entries.select(F.to_json(shape)).distinct().take(MAX_SHAPES + 1)
    if len(shapes) > MAX_SHAPES:
        raise ValueError(
            f"the rules have over {MAX_SHAPES} combinations of host and path lengths"
        )
    return F.from_json(
        F.lit(f"[{','.join(row[0] for row in shapes)}]"), f"array<{_SHAPE_SCHEMA}>"
    )


def _candidate_entry(shape: Column) -> Column:
    """Build the only entry of the given shape that could match the row's URL."""
    host = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -shape["labels"]
    )
    path = F.left(F.col("path"), shape["path_length"])
    return F.struct(shape["kind"].alias("kind"), host.alias("host"), path.alias("path"))


def _entry_fingerprint(entry: Column) -> Column:
    # "#" is a safe delimiter because it never appears in a URL's host or path.
    return fingerprint(F.concat_ws("#", entry["kind"], entry["host"], entry["path"]))
