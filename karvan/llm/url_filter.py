"""URL allowlist and blocklist filtering, with each pattern indexed by its least frequent literal token.

Patterns are case-sensitive and are matched against the URL with its scheme removed and its host lowercased:

* A leading ``||`` anchors to the start of the host or a host label, and a trailing ``|`` anchors to the URL's end.
* ``*`` matches any text, and ``^`` matches any character other than an ASCII letter or digit, or either end of the URL.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karvan.llm.urls import url_host, url_path, url_tail
from karvan.runtime import materialize

MAX_BROADCAST_BYTES = 32 << 20
NUM_SALTS = 64

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A literal next to a wildcard or an unanchored end may match only part of a URL token, so it can't be indexed.
_WHOLE_TOKEN_PATTERN = f"(?<=[^A-Za-z0-9*]){_TOKEN_PATTERN}(?=[^A-Za-z0-9*])"
# Added to every URL's tokens. It is the fallback index key for patterns that contain no whole token.
_WILDCARD_TOKEN = ""


class UrlRule(NamedTuple):
    """A row of a rule table. When several rules match a URL, the one with the highest priority wins."""

    rule: str
    pattern: str
    verdict: str
    priority: int = 0


def site_rule(verdict: str, site: str) -> UrlRule:
    """Build a rule for a host, its subdomains and a path prefix, e.g. ``example.org/en/``. The longest match wins."""
    return UrlRule(
        site, f"||{site}" if "/" in site else f"||{site}/", verdict, len(site)
    )


def create_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Create a DataFrame from a short list of rules. Read long lists from files with the same four columns instead."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_structs.cast(
        "array<struct<rule: string, pattern: string, verdict: string, priority: int>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    key_column: str = "page_id",
    url_column: str = "url",
    default: str = "allow",
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each page's key, ``url``, ``host``, ``path``, winning ``rule`` and its ``priority``, and ``verdict``.

    URLs are joined to the rule index by token, and only the candidate rules' regular expressions are evaluated. An
    index of up to ``broadcast_bytes`` is broadcast. A larger one uses a shuffle join with every token salted.
    Very long URLs are not truncated, and all their tokens are looked up.

    If no rule matches, ``rule`` is null and the verdict is ``default``. Priority ties go to ``block`` over ``allow``,
    then to the rule name that sorts last. A null URL, or one without ``://``, has an empty host and path and matches
    no rule. Rows are deduplicated by key and URL, with nulls treated as equal. Rules with a null pattern or verdict
    are ignored. No other column of ``pages`` is read, and empty input returns no rows.
    """
    normalized_url = F.concat(
        url_host(url_column), url_path(url_column), url_tail(url_column)
    )
    urls = pages.select(
        F.col(key_column).alias("key"),
        F.col(url_column).alias("url"),
        normalized_url.alias("address"),
    )
    tokens = urls.withColumn(
        "token", F.explode(_extract_tokens("address", _TOKEN_PATTERN))
    )

    index = materialize(index_rules(rules, tokens))
    index_bytes = (
        index.agg(F.sum(F.octet_length(F.concat_ws("", *index.columns)) + 64)).first()[
            0
        ]
        or 0
    )
    if index_bytes <= broadcast_bytes:
        candidates = tokens.join(F.broadcast(index), "token")
    else:
        salted_tokens = tokens.withColumn(
            "salt", F.pmod(F.hash("key", "url"), F.lit(NUM_SALTS))
        )
        replicated_index = index.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
        )
        candidates = salted_tokens.join(replicated_index, ["token", "salt"])

    matches = candidates.filter(
        (F.col("address") != "") & F.regexp_like("address", "regex")
    )
    matched_rules = matches.select(
        "key", "url", F.struct("priority", "verdict", "rule").alias("claim")
    )
    all_urls = matched_rules.unionByName(urls.drop("address"), allowMissingColumns=True)
    best_matches = all_urls.groupBy("key", "url").agg(F.max("claim").alias("claim"))
    return best_matches.select(
        F.col("key").alias(key_column),
        "url",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "claim.rule",
        "claim.priority",
        F.coalesce("claim.verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex``, keyed by the pattern ``token`` that is least frequent in ``tokens``."""
    valid_rules = rules.dropna(subset=["pattern", "verdict"]).select(
        "rule", "pattern", "verdict", F.coalesce("priority", F.lit(0)).alias("priority")
    )
    rule_tokens = valid_rules.withColumn(
        "token", F.explode(_extract_tokens("pattern", _WHOLE_TOKEN_PATTERN))
    )
    token_counts = tokens.groupBy("token").agg(F.count("*").alias("uses"))
    sort_key = F.struct(F.coalesce("uses", F.lit(0)), -F.length("token"), "token")
    indexed = (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy(*valid_rules.columns)
        .agg(F.min_by("token", sort_key).alias("token"))
    )
    return indexed.select(
        "token",
        "rule",
        "verdict",
        "priority",
        _pattern_to_regex(F.col("pattern")).alias("regex"),
    )


def _extract_tokens(text_column: str, token_pattern: str) -> Column:
    return F.array_union(
        F.regexp_extract_all(text_column, F.lit(token_pattern), 0),
        F.array(F.lit(_WILDCARD_TOKEN)),
    )


def _pattern_to_regex(pattern: Column) -> Column:
    body = F.regexp_replace(pattern, r"\A\|\||\|\z", "")
    body = F.regexp_replace(body, r"[\\.\[\]{}()+?$|]", r"\\$0")
    body = F.replace(body, F.lit("*"), F.lit(".*"))
    body = F.replace(body, F.lit("^"), F.lit(r"(?:[^A-Za-z0-9]|\A|\z)"))
    start_anchor = F.when(pattern.startswith("||"), r"\A(?:[^/?#]*\.)?").otherwise("")
    end_anchor = F.when(pattern.endswith("|"), r"\z").otherwise("")
    return F.concat(F.lit("(?s)"), start_anchor, body, end_anchor)
