"""The Bloom filter cascade is exact, and URL verdicts match a brute-force reference."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import assert_matches_sql, to_multiset, create_df, plan_of
from vaultwright.llm import jobs, sql, url_filter
from vaultwright.llm.bloom_cascade import build_cascade, fingerprint
from vaultwright.llm.url_filter import filter_urls

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net/",
        "http://a.net",
        "http://a.net?x=/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/",
        "http://example.net/EN/",
        "http://badexample.net/en/1",
    ),
    *(
        "http://example.net/en",
        "http://example.com:80/de/",
        "http://É.org/fr/é#/?",
        "x://.net//",
    ),
    *(
        "http://a.com/?u=http://b.net/",
        "http://a\n.net/\nb",
        "http://planet/",
        "http://a.net./",
    ),
    f"http://{'a.' * 5_000}example.com/de/{'b/' * 5_000}",
]


def create_pages_df(spark, urls):
    df = create_df(spark, "page_id long, url string", urls)
    return df.withColumns(
        {name: F.lit("clash") for name in (*CONFLICTING_COLUMNS, "path", "entries")}
    )


def create_rules_df(spark, rules):
    return create_df(spark, "rule string, verdict string", rules)


def test_cascade_corrects_first_level_false_positives(spark):
    universe_df = spark.range(200_000).select(
        "id", fingerprint(F.col("id")).alias("key")
    )
    cascade = build_cascade(universe_df.filter("id % 4 = 0"), universe_df)
    table = universe_df.toArrow()
    keys = table["key"].combine_chunks()
    expected = table["id"].to_numpy() % 4 == 0
    assert (
        len(cascade.levels) >= 3 and (cascade.levels[0].accepts(keys) != expected).any()
    )
    assert (cascade.contains(keys) == expected).all()
    assert sum(level.words.nbytes for level in cascade.levels) < 3 * expected.sum()


@pytest.mark.parametrize("rules_per_cascade", [url_filter.RULES_PER_CASCADE, 25])
def test_verdicts_match_brute_force_without_join_or_shuffle(
    spark, monkeypatch, rules_per_cascade
):
    monkeypatch.setattr(url_filter, "RULES_PER_CASCADE", rules_per_cascade)
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, f"/{''.join(rng.choices('x/', k=3))}"[: rng.randint(0, 4)]

    rules = [
        (*generate_host_and_path(), rng.choice(url_filter.VERDICTS)) for _ in range(40)
    ]
    url_parts = [generate_host_and_path() for _ in range(400)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        expected.append((None, host, path, rule, verdict))

    rule_rows = [
        (domain.upper() + prefix, verdict) for domain, prefix, verdict in rules
    ]
    rules_df = create_rules_df(
        spark, [*rule_rows, (None, "allow"), ("a", None), ("/", "allow")]
    )
    pages_df = create_pages_df(
        spark, [(None, f"http://{host}{path}") for host, path in url_parts]
    )
    result = filter_urls(pages_df, rules_df, default="block")
    assert "Join" not in plan_of(result) and "Exchange" not in plan_of(result)
    assert to_multiset(result) == to_multiset(expected)


def test_filter_urls_handles_empty_pages_or_rules(spark):
    assert filter_urls(
        create_pages_df(spark, []), create_rules_df(spark, [("a/", "block")])
    ).isEmpty()
    unmatched_df = filter_urls(
        create_pages_df(spark, [(1, "x://a/")]), create_rules_df(spark, [])
    )
    assert to_multiset(unmatched_df) == to_multiset([(1, "a", "/", None, "allow")])


def test_edge_case_urls_match_reference_sql(spark, tmp_path):
    pages_df = create_pages_df(spark, enumerate(EDGE_CASE_URLS)).select(
        "page_id", "url"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_sql(
        jobs.url_verdicts(spark, str(tmp_path)), sql.URL_VERDICTS, tmp_path
    )


def test_url_verdicts_job_matches_reference_sql(spark, sample_folder):
    assert_matches_sql(
        jobs.url_verdicts(spark, sample_folder), sql.URL_VERDICTS, sample_folder
    )
