"""Allow or block URLs using pattern rules, with each rule indexed by its rarest token.

A pattern is a host, optionally followed by a path, such as `example.com/en/`. It matches that host and its subdomains
when the URL's path starts with the pattern's path. `*` matches any characters within the host or within the path, and
a trailing `$` anchors the end of the path. Hosts are case-insensitive for A-Z; paths are case-sensitive.

A token is a maximal run of ASCII letters and digits. A matching URL contains all of the pattern's tokens, so each rule
only needs to be indexed by one of them, ideally the one found in the fewest URLs. URLs are joined to candidate rules
on token, and regexes are evaluated only for those candidates. The rules are a regular DataFrame, so there can be
millions of them. Only rules without a complete token, such as `*casino*`, are evaluated against every URL.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    inline,
    length,
    lit,
    min_by,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substring_index,
    translate,
    when,
)

from marketlens.llm.corpus import read_corpus
from marketlens.operators.joins import skew_join
from marketlens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

PAGE_RULES = (
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Added to every URL and rule, so rules without a complete token still have a join key.
_WILDCARD_TOKEN = ""
_TOKEN_PATTERN = "[a-z0-9]+"
# Skip runs next to a wildcard or at the unanchored end of a path, as they may be only part of a URL's token.
_WHOLE_TOKEN_PATTERN = "(?<![a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tokens(text: Column, token_pattern: str) -> Column:
    return explode(
        array_union(
            regexp_extract_all(_ascii_lower(text), lit(token_pattern), 0),
            array(lit(_WILDCARD_TOKEN)),
        )
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    return replace(
        regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0"),
        lit("*"),
        lit(wildcard_regex),
    )


def _explode_rule_tokens(rules_df: DataFrame) -> DataFrame:
    """Return one row per rule and candidate index token, along with the rule's regex."""
    rule, verdict = col("rule"), col("verdict")
    pattern = regexp_replace(rule, r"\$\z", "")
    host = _ascii_lower(substring_index(pattern, "/", 1))
    path = regexp_extract(pattern, "(?s)/.*", 0)
    end_anchor = (
        when(rule.endswith("$"), r"\z").when(path == "", r"(?:/|\z)").otherwise("")
    )
    regex = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        _wildcard_to_regex(path, ".*"),
        end_anchor,
    )
    terminated_pattern = concat(pattern, when(end_anchor == "", "").otherwise("/"))
    verdict_error = raise_error(
        format_string(f"the verdict of rule %s must be {ALLOW} or {BLOCK}", rule)
    )
    validated_verdict = (
        when(verdict.isin(ALLOW, BLOCK), verdict)
        .otherwise(verdict_error)
        .alias("verdict")
    )
    non_empty_df = rules_df.filter(rule != "")
    return non_empty_df.select(
        rule,
        validated_verdict,
        regex.alias("regex"),
        _tokens(terminated_pattern, _WHOLE_TOKEN_PATTERN).alias("token"),
    )


def index_rules(rules_df: DataFrame, url_tokens_df: DataFrame) -> DataFrame:
    """Return one row per rule with `rule`, `verdict`, `regex` and `token`, its least frequent token in the URLs."""
    token_counts_df = url_tokens_df.groupBy("token").agg(count("*").alias("urls"))
    rule_tokens_df = skew_join(
        _explode_rule_tokens(rules_df), token_counts_df, ["token"], "left"
    )
    sort_key = struct(coalesce("urls", lit(0)), -length("token"), "token")
    return rule_tokens_df.groupBy("rule", "verdict", "regex").agg(
        min_by("token", sort_key).alias("token")
    )


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the highest-priority matching `rule` and the `verdict` for every row.

    `rules_df` has the columns `rule` (a pattern) and `verdict`. The longest matching pattern takes precedence; ties go
    to block rules, then to the last pattern in alphabetical order. If no rule matches, `rule` is null and the verdict
    is `default`. Null and empty patterns never match, and a verdict other than allow or block raises an error.

    The host follows the first `://` and includes any port or user name, and the path ends before `?` or `#`. Both are
    empty if the URL is null, empty or has no `://`. URLs may have any length. Ids are passed through, so rows with null
    or duplicate ids are evaluated normally. Other columns are ignored, and empty input produces empty output.
    """
    url = coalesce(url_column, lit(""))
    host = _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    urls_df = pages_df.select(
        col(id_column).alias("page_id"), host.alias("host"), path.alias("path")
    )
    urls_df = urls_df.withColumn("address", concat("host", "path"))
    url_tokens_df = urls_df.select(
        "page_id", "address", _tokens(col("address"), _TOKEN_PATTERN).alias("token")
    )
    candidates_df = skew_join(
        url_tokens_df, materialize(index_rules(rules_df, url_tokens_df)), ["token"]
    )
    best_match = F.max(struct(length("rule"), "verdict", "rule")).alias("decision")
    decisions_df = (
        candidates_df.filter(regexp_like("address", "regex"))
        .groupBy("address")
        .agg(best_match)
    )
    verdict = coalesce("decision.verdict", lit(default)).alias("verdict")
    return skew_join(urls_df, decisions_df, ["address"], "left").select(
        "page_id", "host", "path", "decision.rule", verdict
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return an allow or block verdict for every page by applying `PAGE_RULES` to its URL."""
    rule_structs = [
        struct(lit(rule).alias("rule"), lit(verdict).alias("verdict"))
        for rule, verdict in PAGE_RULES
    ]
    rules_df = spark.range(1, numPartitions=1).select(inline(array(*rule_structs)))
    return apply_url_rules(read_corpus(spark, source, "pages"), rules_df)
