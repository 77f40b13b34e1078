"""Compare URL filter verdicts with a pure Python reference. All URLs are synthetic."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from statistics import fmean, pvariance

import pytest

from claimrisk.errors import InputError
from claimrisk.llm.corpus import read_table
from claimrisk.llm.queries import URL_RULES, url_verdicts
from claimrisk.llm.url_filter import UrlFilter
from tests.llm.texts import bag, prose
from tests.support import as_dict, get_executed_plan

RULES_SCHEMA = "host string, path string, verdict string"

# Maps each URL to its expected host, path and matching rule in ``URL_RULES``.
CASES = {
    "https://a.com/x?y#z": ("a.com", "/x", "com/"),
    "HTTP://Blog.Example.COM/en/A": ("blog.example.com", "/en/A", "example.com/en/"),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/"),
    "http://com/": ("com", "/", "com/"),
    "http://a.com": ("a.com", "", None),
    "http://a.com:80/": ("a.com:80", "/", None),
    "http://a.net?to=http://b.net/es/": ("a.net", "", None),
    "://Ä\U0001f600.net/fr/\n#/": ("Ä\U0001f600.net", "/fr/\n", "net/fr/"),
    "http://a.net/es": ("a.net", "/es", None),
    "a.com/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
    f"http://{'a.' * 20_000}net/es/{'é' * 200_000}": (
        f"{'a.' * 20_000}net",
        f"/es/{'é' * 200_000}",
        "net/es/",
    ),
}


def _make_pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def _make_urls(domain: str, count: int, is_spam: bool) -> list[str]:
    syllables = "win ca$h xxx 4u free" if is_spam else "ba ko ri mu te sa"
    seeds = random.Random(domain).sample(range(10**6), count)
    return [
        "http://" + prose(seed, 2, syllables).replace(" ", f".{domain}/")
        for seed in seeds
    ]


def _reference_likelihood_ratio(url: str, models: list[dict], order: int) -> float:
    text = "\x02" * order + url + "\x03"
    log_ratio = 0.0
    for pos in range(order, len(text)):
        for sign, model in zip((-1, 1), models):
            prob = 1 / 256
            for context_len in range(order + 1):
                if next_counts := model.get(text[pos - context_len : pos]):
                    prob = (next_counts[text[pos]] + len(next_counts) * prob) / (
                        next_counts.total() + len(next_counts)
                    )
            log_ratio += sign * math.log(prob)
    return log_ratio / (len(url) + 1)


def test_parses_edge_case_urls_and_matches_rules(spark):
    pages_df = _make_pages(spark, [*CASES, *CASES]).selectExpr(
        "nullif(page_id % 15, 0) AS page_id",
        "url",
        "1 AS key",
        "2 AS row",
        "3 AS `a.b`",
    )
    rules_df = spark.createDataFrame(URL_RULES, RULES_SCHEMA)
    verdicts_df = UrlFilter().judge(pages_df.withColumn("rule", pages_df.key), rules_df)
    assert bag(
        verdicts_df.drop("host", "path", "rule", "verdict", "ratio", "score")
    ) == bag(pages_df)
    verdict_by_rule = {host + path: verdict for host, path, verdict in URL_RULES}
    for row in verdicts_df.collect():
        assert (row.host, row.path, row.rule) == CASES[row.url] and 0 <= row.score <= 1
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.score > 0.5 else "allow"
        )
    assert UrlFilter().judge(pages_df.limit(0), rules_df).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [0, 2**26])
def test_scores_match_reference_and_generalize_to_unseen_domains(
    spark, broadcast_bytes
):
    labelled = [set(_make_urls("good", 300, False)), set(_make_urls("bad", 200, True))]
    unlabelled = _make_urls("new", 50, False), _make_urls("org", 50, True)
    rules_df = spark.createDataFrame(
        [("good", None, "allow"), ("BAD", "/", "block")], RULES_SCHEMA
    )
    pages_df = _make_pages(
        spark,
        [
            *labelled[0],
            *labelled[1],
            *unlabelled[0],
            *unlabelled[1],
            *[min(labelled[1])] * 300,
        ],
    )
    results = (
        UrlFilter(order=3, broadcast_bytes=broadcast_bytes)
        .judge(pages_df, rules_df)
        .collect()
    )

    models = [defaultdict(Counter), defaultdict(Counter)]
    holdout_sets = [
        {url for url in urls if zlib.crc32(url.encode()) % 5 == 0} for urls in labelled
    ]
    for model, urls, holdout in zip(models, labelled, holdout_sets):
        for text in ("\x02" * 3 + url + "\x03" for url in urls - holdout):
            for pos in range(3, len(text)):
                for context_len in range(4):
                    model[text[pos - context_len : pos]][text[pos]] += 1
    allow_ratios, block_ratios = (
        [_reference_likelihood_ratio(url, models, 3) for url in urls]
        for urls in holdout_sets
    )
    variance = (
        len(allow_ratios) * pvariance(allow_ratios)
        + len(block_ratios) * pvariance(block_ratios)
    ) / len(allow_ratios + block_ratios)
    for row in results:
        assert row.ratio == pytest.approx(
            _reference_likelihood_ratio(row.url, models, 3), abs=1e-7
        )
        log_odds = (
            (row.ratio - fmean(allow_ratios)) ** 2
            - (row.ratio - fmean(block_ratios)) ** 2
        ) / (2 * variance)
        assert row.score == pytest.approx((1 + math.tanh(log_odds / 2)) / 2, abs=1e-5)
    blocked_by_model = {
        row.url for row in results if row.verdict == "block" and row.rule is None
    }
    assert blocked_by_model == set(unlabelled[1])


def test_falls_back_to_rules_without_examples_of_both_classes(spark):
    pages_df = _make_pages(spark, ["http://a.b/c", "http://a.b/d", "http://x.y/c"])
    conflicting_rules = [
        ("a.b", "/c", "allow"),
        ("a.b", "/c", "block"),
        (None, "/", "block"),
    ]
    allowed_df = UrlFilter().drop_blocked(
        pages_df, spark.createDataFrame(conflicting_rules, RULES_SCHEMA)
    )
    assert bag(allowed_df) == bag(pages_df.where("page_id > 0"))
    verdicts_df = UrlFilter().judge(pages_df, spark.createDataFrame([], RULES_SCHEMA))
    assert as_dict(verdicts_df, "verdict", "score") == {"allow": 0}
    with pytest.raises(InputError):
        UrlFilter().judge(
            pages_df, spark.createDataFrame([("a.b", "/", None)], RULES_SCHEMA)
        )


def test_classifies_all_sample_pages_without_python_udfs(spark, medium_tables):
    verdicts_df = url_verdicts(spark, medium_tables)
    assert bag(verdicts_df, "page_id") == bag(
        read_table(spark, medium_tables, "pages"), "page_id"
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(verdicts_df)
    )
    agreement_df = verdicts_df.where("rule IS NOT NULL").selectExpr(
        "avg(int((score > 0.5) = (verdict = 'block')))"
    )
    assert agreement_df.first()[0] > 0.9
