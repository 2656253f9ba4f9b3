import random
from fnmatch import fnmatchcase

import pytest
from pyspark.errors import PySparkException

from marketlens.llm.url_filter import index_rules, apply_url_rules, url_verdicts
from marketlens.session import configured
from tests.llm.texts import assert_matches_sql, with_clashing_columns, write_corpus
from tests.support import NO_BROADCAST_CONF, get_physical_plan, collect_sorted

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "https://Example.COM/en/a?x=/#y": (
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "http://example.org/x.net/es/": ("example.org", "/x.net/es/", None, "allow"),
    "x://net/fr/\n://example.com/": (
        "net",
        "/fr/\n://example.com/",
        "net/fr/",
        "block",
    ),
    "http://É\n.net/es/": ("É\n.net", "/es/", "net/es/", "block"),
    "example.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, urls, page_ids=None):
    return spark.createDataFrame(
        list(zip(page_ids or range(len(urls)), urls)), "page_id long, url string"
    )


def make_rules_df(spark, *rows):
    return spark.createDataFrame(list(rows), "rule string, verdict string")


def test_edge_cases_and_samples_match_sql_definition(spark, samples, tmp_path):
    edge_case_source = write_corpus(
        tmp_path,
        pages=[{"page_id": page_id, "url": url} for page_id, url in enumerate(CASES)],
    )
    assert [
        row[1:] for row in collect_sorted(url_verdicts(spark, edge_case_source))
    ] == list(CASES.values())
    for source in (edge_case_source, str(samples / "sf0.01")):
        assert_matches_sql(url_verdicts(spark, source), "url_verdicts", source)


def matches_pattern(pattern: str, host: str, path: str) -> bool:
    rule_host, slash, rule_path = pattern.removesuffix("$").partition("/")
    host_matches = fnmatchcase(host, rule_host) or fnmatchcase(host, f"*.{rule_host}")
    return host_matches and fnmatchcase(
        path, slash + rule_path + ("" if pattern.endswith("$") else "*")
    )


def test_indexed_matching_equals_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path(words: list[str]) -> tuple[str, str]:
        labels, segments = (
            rng.choices(words, k=rng.randint(min_count, 2)) for min_count in (1, 0)
        )
        return ".".join(labels), "".join(f"/{segment}" for segment in segments)

    words = ["a", "ab", "b", "a-b", "a+", "b1"]
    host_paths = [generate_host_and_path(words) for _ in range(400)]
    patterns = {
        "".join(generate_host_and_path([*words, "a*", "*b"]))
        + rng.choice(["", "", "$", "/"])
        for _ in range(60)
    }
    rules = [(pattern, rng.choice(["allow", "block"])) for pattern in sorted(patterns)]
    expected = [
        max(
            (
                (len(rule), verdict, rule)
                for rule, verdict in rules
                if matches_pattern(rule, *host_path)
            ),
            default=(0, "block", None),
        )
        for host_path in host_paths
    ]
    pages_df = pages(spark, [f"http://{host}{path}?a.b/" for host, path in host_paths])
    with configured(spark, NO_BROADCAST_CONF):
        verdicts_df = apply_url_rules(
            pages_df, make_rules_df(spark, *rules), default="block"
        )
        assert [
            row[1:] for row in collect_sorted(verdicts_df, "page_id", "verdict", "rule")
        ] == [row[1:] for row in expected]
    assert len(
        {row[2] for row in expected}
    ) > 15 and "NestedLoop" not in get_physical_plan(verdicts_df)


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [(token,) for token in ["", "", "", "com", "com", "shop", "shop", "cart"]],
        ["token"],
    )
    expected = {
        "*shop*": "",
        "com/cart": "com",
        "com/cart$": "cart",
        "rare*.com": "com",
        "shop.com/cart/": "cart",
    }
    rules_df = make_rules_df(spark, *((pattern, "block") for pattern in expected))
    assert (
        dict(collect_sorted(index_rules(rules_df, tokens_df), "rule", "token"))
        == expected
    )


def test_handles_ties_duplicates_nulls_and_long_urls(spark):
    rules_df = make_rules_df(
        spark,
        ("a.org", "allow"),
        ("a.org", "block"),
        ("a.org", "block"),
        (None, "block"),
        ("", "block"),
    )
    pages_df = pages(
        spark,
        ["http://a.org/" + "x/" * 200_000, "http://b.org", "http://b.org", None],
        [None, 1, 1, 2],
    )
    verdicts_df = apply_url_rules(
        with_clashing_columns(pages_df), with_clashing_columns(rules_df)
    )
    assert collect_sorted(verdicts_df, "page_id", "verdict") == [
        (None, "block"),
        (1, "allow"),
        (1, "allow"),
        (2, "allow"),
    ]


def test_handles_empty_tables_and_rejects_invalid_verdicts(spark):
    assert apply_url_rules(
        pages(spark, []), make_rules_df(spark, ("org", "block"))
    ).isEmpty()
    assert collect_sorted(
        apply_url_rules(pages(spark, ["http://a.org"]), make_rules_df(spark)),
        "rule",
        "verdict",
    ) == [(None, "allow")]
    with pytest.raises(PySparkException, match="verdict of rule org"):
        apply_url_rules(pages(spark, []), make_rules_df(spark, ("org", None)))
