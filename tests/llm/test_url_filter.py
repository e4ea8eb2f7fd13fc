import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array

from tests.helpers import evaluate_expression, make_df
from wattweave.llm.queries import URL_RULES
from wattweave.llm.url_filter import (
    build_rule_index,
    match_url_rule,
    probe_index,
    url_host,
    url_path,
)

RULES_SCHEMA = "host string, path string, verdict string"


def evaluate_url_rules(urls, rules, **options):
    index = build_rule_index(make_df(RULES_SCHEMA, rules))
    return [
        (result["rule"], result["verdict"])
        for result in evaluate_expression(
            "rule string", urls, match_url_rule("rule", index, **options)
        )
    ]


def test_extracts_host_and_path():
    # These URLs, including the credentials in one of them, are synthetic test data.
    cases = {
        None: ["", ""],
        "": ["", ""],
        "example.org/es/": ["", ""],
        "HTTP://WWW.Éx.ORG/Es/?a#b": ["www.Éx.org", "/Es/"],
        "http://a.org?next=http://b.org/x": ["a.org", ""],
        "://user:pw@a.org:80/x\ny#z/": ["user:pw@a.org:80", "/x\ny"],
        "file:///etc": ["", "/etc"],
    }
    assert evaluate_expression(
        "url string", list(cases), array(url_host("url"), url_path("url"))
    ) == list(cases.values())


def test_longest_matching_rule_takes_precedence():
    cases = [
        ("http://a.b.example.org/en/17", ("example.org/en/1", "block")),
        ("http://a.b.example.org/en/17", ("example.org/en/1", "block")),
        ("http://example.org/es", ("org/", "allow")),
        ("http://badexample.org/es/", ("org/", "allow")),
        ("http://example.org", (None, "allow")),
        ("http://COM/de/", ("com/de/", "block")),
        (
            "http://" + "a." * 100_000 + "com/de/" + "x" * 1_000_000,
            ("com/de/", "block"),
        ),
        (None, (None, "allow")),
    ]
    assert evaluate_url_rules([url for url, _ in cases], URL_RULES) == [
        expected for _, expected in cases
    ]


def test_handles_ties_and_malformed_rules():
    rules = [
        ("B.c", None, "allow"),
        ("c", "x", "block"),
        ("d", "", "allow"),
        ("d", "", "block"),
    ]
    rules += [(None, "/", "allow"), ("", "", "allow"), ("e", "", None)]
    actual = evaluate_url_rules(
        ["s://b.c/x", "s://c/x", "s://d", "s://e/", "nothing"], rules, default="block"
    )
    assert actual == [
        ("b.c", "allow"),
        ("c/x", "block"),
        ("d", "block"),
        (None, "block"),
        (None, "block"),
    ]


def test_handles_empty_rules_and_empty_input():
    assert evaluate_url_rules(["http://a.org/"], []) == [(None, "allow")]
    assert evaluate_url_rules([], URL_RULES) == []


def test_hash_collisions_are_resolved_by_string_comparison():
    segments = [
        pa.record_batch(
            {
                "digest": [1, 7, 7],
                "rule": ["a", "b", "c"],
                "blocks": [False, False, True],
            }
        ),
        pa.record_batch({"digest": [7, 9], "rule": ["d", "e"], "blocks": [True, True]}),
    ]
    is_match, is_blocked = probe_index(
        segments, np.array([7, 7, 7, 7, 8]), pa.array(["b", "c", "d", "x", "e"])
    )
    assert (is_match.tolist(), is_blocked.tolist()) == (
        [True, True, True, False, False],
        [False, True, True, False, False],
    )


def test_index_lookup_matches_linear_scan_on_random_rules():
    rng = random.Random(3)

    def generate_host_and_path():
        host = ".".join(rng.choices("abcde", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(400)
    }
    pages = [generate_host_and_path() for _ in range(1000)]

    def match_by_linear_scan(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return ("".join(best_rule), rules[best_rule]) if best_rule else (None, "allow")

    actual = evaluate_url_rules(
        [f"http://{host}{path}" for host, path in pages],
        [(*rule, verdict) for rule, verdict in rules.items()],
    )
    assert actual == [match_by_linear_scan(*page) for page in pages]


def test_raises_when_index_exceeds_size_limit():
    with pytest.raises(ValueError, match="max_bytes"):
        build_rule_index(make_df(RULES_SCHEMA, URL_RULES), max_bytes=10)
