"""Tests for URL allow/block lists and mined association rules. All URLs are synthetic."""

import random
from itertools import combinations

from pinkslip.llm import queries
from pinkslip.llm.tables import LABELS, PAGES
from pinkslip.llm.url_rules import classify_urls, mine_rules
from tests.llm.support import generate_vocabulary, add_clashing_columns
from tests.support import (
    LARGE_DATA_SPARK_CONF,
    assert_same_rows,
    create_df,
    settings,
    values,
    append_to_table,
)

LABELLED_URL_SCHEMA = "url string, verdict string"
RULE_SCHEMA = (
    "antecedent array<string>, consequent string, support double, confidence double"
)


def test_applies_longest_listed_rule_and_falls_back_to_mined_rules(spark):
    expected = {
        "http://WWW.Example.NET/en/1?x#y": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://bets.example.net/en/": (
            "bets.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "x://É.com:80/a\nb://net/": ("É.com:80", "/a\nb://net/", None, "allow"),
        "https://bets.example.com/": ("bets.example.com", "/", None, "block"),
        "https://bets.example.com/help": ("bets.example.com", "/help", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    mined_rules_df = create_df(
        spark,
        RULE_SCHEMA,
        [
            (["host:bets"], "block", 0.1, 0.96),
            (["path:help", "host:bets"], "allow", 0.01, 1.0),
        ],
    )
    rows = [*enumerate(expected), *[(None, "https://bets.example.com/")] * 9]
    with settings(spark, LARGE_DATA_SPARK_CONF):
        classified_df = classify_urls(
            add_clashing_columns(create_df(spark, PAGES.schema, rows)),
            mined_rules_df,
            queries.LISTED_URLS,
        )
        assert_same_rows(
            classified_df.drop("mined_rule", "confidence"),
            [(page_id, *expected[url]) for page_id, url in rows],
        )


def test_mined_rules_match_exhaustive_search(spark):
    rng = random.Random(1)
    paths = [rng.sample("abcdefg", rng.randint(1, 5)) for _ in range(300)]
    verdicts = [
        "block" if {"a", "b"} <= set(path) or rng.random() < 0.05 else "allow"
        for path in paths
    ]
    candidates = {}
    for size in (1, 2, 3):
        for tokens in map(frozenset, combinations("abcdefg", size)):
            matches = [
                verdict
                for path, verdict in zip(paths, verdicts, strict=True)
                if tokens <= set(path)
            ]
            confidences = {
                verdict: matches.count(verdict) / len(matches)
                for verdict in matches
                if matches.count(verdict) >= 9
            }
            candidates |= {
                (tokens, verdict): confidence
                for verdict, confidence in confidences.items()
                if confidence >= 0.75
            }
    expected = {
        (frozenset(f"path:{token}" for token in tokens), verdict, confidence)
        for (tokens, verdict), confidence in candidates.items()
        if not any(
            subset < tokens
            and subset_verdict == verdict
            and subset_confidence >= confidence
            for (subset, subset_verdict), subset_confidence in candidates.items()
        )
    }
    assert (frozenset({"path:a", "path:b"}), "block", 1.0) in expected

    rows = [
        (f"http://{i}/{'/'.join(path)}", verdicts[i]) for i, path in enumerate(paths)
    ]
    labelled_df = create_df(
        spark,
        LABELLED_URL_SCHEMA,
        [*rows, *rows[:1] * 50, ("http://1/a", None), ("http://1/b", "unsure")],
    )
    rules_df = mine_rules(labelled_df, min_support=0.03, min_confidence=0.75)
    assert {
        (frozenset(rule.antecedent), rule.consequent, rule.confidence)
        for rule in rules_df.collect()
    } == expected


def test_distant_tokens_in_long_urls_form_rules_only_with_min_support(spark):
    middle = "/".join(f"m{letter}" for letter in "abcdefghijklmnopqrst")
    cases = [("a", "z", "block"), ("a", "y", "allow"), ("b", "z", "allow")] * 5 + [
        ("b", "y", "block")
    ] * 4
    rows = [
        (f"http://{n}/{first}/{middle}/{last}", verdict)
        for n, (first, last, verdict) in enumerate(cases)
    ]
    # Make the trailing tokens the most frequent, so the middle tokens rank between them and the leading tokens.
    rows += [(f"http://{n}/y/z", ("allow", "block")[n % 2]) for n in range(40)]
    rules = mine_rules(create_df(spark, LABELLED_URL_SCHEMA, rows)).collect()
    assert sorted((*rule.antecedent, rule.consequent) for rule in rules) == [
        ("path:a", "path:y", "allow"),
        ("path:a", "path:z", "block"),
        ("path:b", "path:z", "allow"),
    ]


def test_rules_mined_from_labelled_pages_block_unlabelled_pages(spark, tmp_path):
    shared_path = "/".join(generate_vocabulary(60))
    urls = [f"http://farm.example.com/{shared_path}/{i}" for i in range(12)]
    urls += [f"http://news.example.com/{shared_path}/{i}.html" for i in range(12, 24)]
    urls += [
        *(f"http://lucky-casino.example.com/?{i}" for i in range(6)),
        "http://lucky.example.com/",
    ]
    append_to_table(tmp_path, PAGES, enumerate(urls))
    append_to_table(
        tmp_path,
        LABELS,
        [(i, int(i >= 12), 0) for i in range(0, 24, 2)] + [(None, None, 1)],
    )
    classified_df = queries.url_verdicts(spark, str(tmp_path)).orderBy("page_id")
    assert (
        values(classified_df, "verdict")
        == ["block"] * 12 + ["allow"] * 12 + ["block"] * 7
    )


def test_empty_tables_return_no_verdicts(spark, tmp_path):
    for table in (PAGES, LABELS):
        append_to_table(tmp_path, table, [])
    assert queries.url_verdicts(spark, str(tmp_path)).collect() == []
