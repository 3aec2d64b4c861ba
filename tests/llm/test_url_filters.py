"""Tests for rule-based URL filtering. All URLs are synthetic test data."""

import random

import pyarrow.parquet as pq
import pytest

from campusworks.llm.queries import URL_RULES, url_verdicts
from campusworks.llm.statements import URL_VERDICTS_SQL
from campusworks.llm.url_filters import apply_url_rules, create_rule_table
from campusworks.session import setting
from tests.llm.brute_force import digest
from tests.llm.corpora import sort_rows, make_documents_df, records, query_duckdb
from tests.support.compare import assert_rows


def collect_url_verdicts(spark, urls, rules, **options):
    pages_df = make_documents_df(
        spark,
        [(None if i % 2 else 1, url) for i, url in enumerate(urls)],
        "host",
        "verdict",
    )
    results = records(
        apply_url_rules(
            pages_df,
            create_rule_table(spark, rules),
            id_col="doc_id",
            url_col="text",
            **options,
        )
    )
    return sort_rows(
        (row["text"], row["host"], row["path"], row["rule"], row["verdict"])
        for row in results
    )


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    deep_host = "a." * 3000 + "example.com"
    deep_path = "/de" * 5000
    expected = [
        (
            "https://M.Example.NET/en/1?x=/de/#y",
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("x://net/a\nb://org/fr/", "net", "/a\nb://org/fr/", "net/", "block"),
        ("://É.ORG/fr/", "É.org", "/fr/", "org/fr/", "allow"),
        (
            f"http://{deep_host}{deep_path}",
            deep_host,
            deep_path,
            "example.com/de/",
            "block",
        ),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 3
    assert collect_url_verdicts(
        spark, [row[0] for row in expected], URL_RULES
    ) == sort_rows(expected)


def test_handles_ties_and_incomplete_rules(spark):
    rules = [
        ("allow", "a.test", "/x"),
        ("block", "A.test", "/x"),
        ("block", "test", "/xyz"),
        ("allow", "b.test", "/x"),
    ]
    rules += [
        ("allow", "c.test", None),
        ("allow", None, "/"),
        ("allow", "", ""),
        (None, "d.test", "/"),
    ]
    urls = ["s://a.test/x1", "s://b.test/xyz", "s://c.test", "s://d.test/", None]
    assert [
        row[3:] for row in collect_url_verdicts(spark, urls, rules * 2, default="block")
    ] == [
        ("a.test/x", "block"),
        ("b.test/x", "allow"),
        ("c.test", "allow"),
        (None, "block"),
        (None, "block"),
    ]


def test_hash_prefix_collision_does_not_match_rule(spark):
    host_by_hash = {}
    hosts = (f"h{i}.test" for i in range(10**6))
    pairs = (
        (host_by_hash.setdefault(digest(f"{host}#/")[:8], host), host) for host in hosts
    )
    blocked_host, colliding_host = next(pair for pair in pairs if pair[0] != pair[1])
    results = collect_url_verdicts(
        spark,
        [f"s://{blocked_host}/", f"s://{colliding_host}/"],
        [("block", blocked_host, "/")],
    )
    assert {row[1]: row[4] for row in results} == {
        blocked_host: "block",
        colliding_host: "allow",
    }


def test_handles_empty_pages_or_rules(spark):
    assert collect_url_verdicts(spark, [], URL_RULES) == []
    assert collect_url_verdicts(spark, ["s://a.net/"], []) == [
        ("s://a.net/", "a.net", "/", None, "allow")
    ]


def test_sample_pages_match_reference_sql(spark, sample_dir):
    expected = query_duckdb(
        URL_VERDICTS_SQL, pages=pq.read_table(f"{sample_dir}/pages.parquet")
    )
    assert_rows(url_verdicts(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "broadcast_bytes", ["10m", "-1"], ids=["few rules", "too many to broadcast"]
)
def test_random_rules_match_brute_force(spark, broadcast_bytes):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices("ab", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/", k=rng.randrange(5)))

    def build_expected_row(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        *_, verdict, rule = max(
            ((len(h + p), len(h), v, h + p) for v, h, p in matching_rules),
            default=("allow", None),
        )
        return f"s://{host}{path}", host, path, rule, verdict

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(40)
    ]
    expected = [build_expected_row(*random_host_and_path()) for _ in range(400)]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_bytes):
        assert collect_url_verdicts(
            spark, [row[0] for row in expected], rules
        ) == sort_rows(expected)
