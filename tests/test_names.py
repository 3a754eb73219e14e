"""Tests for company name resolution, checked against a brute-force pairwise comparison."""

import random
import string
from collections import Counter

from pinkslip.functions.text import WHITE_SPACE
from pinkslip.operators.names import resolve_company_names
from tests.support import assert_same_rows, event, create_events_df, collect_tuples

NAME_NORMALIZATION_TABLE = str.maketrans(
    string.ascii_uppercase, string.ascii_lowercase, WHITE_SPACE + string.punctuation
)


def is_fuzzy_match(left, right):
    shorter, longer = sorted(
        (
            left.translate(NAME_NORMALIZATION_TABLE),
            right.translate(NAME_NORMALIZATION_TABLE),
        ),
        key=len,
    )
    if shorter == longer or len(shorter) < 8:
        return shorter == longer != ""
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_resolve_names(names):
    counts = Counter(names)
    groups = []
    for name in counts:
        matching_groups = [
            group
            for group in groups
            if any(is_fuzzy_match(name, member) for member in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {name}.union(*matching_groups)
        ]
    return [
        (
            name,
            counts[name],
            min(group, key=lambda x: (-counts[x], x)),
            len(group),
            sum(map(counts.get, group)),
        )
        for group in groups
        for name in group
    ]


def get_canonical_names(spark, names):
    return dict(
        collect_tuples(
            resolve_company_names(create_events_df(spark, map(event, names))),
            "company",
            "canonical_company",
        )
    )


def test_name_resolution_matches_brute_force(spark):
    rng = random.Random(5)
    names = ["".join(rng.choices("aAb🚀é. ", k=rng.randint(0, 13))) for _ in range(700)]
    assert_same_rows(
        resolve_company_names(create_events_df(spark, map(event, names))),
        brute_force_resolve_names(names),
    )


def test_transitive_matches_resolve_to_most_frequent_spelling(spark):
    chain = ["x" * i + "northwindlabs"[i:] for i in range(14)]
    assert set(get_canonical_names(spark, [*chain, chain[9]]).values()) == {chain[9]}


def test_short_names_transpositions_and_punctuation_only_names_are_not_merged(spark):
    distinct_names = [
        "abcdefg",
        "abcdefx",
        "abcdefgh",
        "northwind",
        "nortwhind",
        "...",
        "---",
        "",
        " ",
    ]
    assert get_canonical_names(spark, [*distinct_names, None]) == {
        name: name for name in distinct_names
    }


def test_detects_typo_at_end_of_long_name(spark):
    prefix = "".join(random.Random(1).choices(string.ascii_lowercase, k=3000))
    canonical_names = get_canonical_names(
        spark, [prefix + "a", prefix + "b", prefix + "xyz"]
    )
    assert [canonical_names[prefix + suffix] for suffix in ("b", "xyz")] == [
        prefix + "a",
        prefix + "xyz",
    ]
