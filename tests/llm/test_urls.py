import re
from random import Random

import pytest

from boardpulse.llm import queries
from boardpulse.llm.urls import ALLOW, BLOCK, evaluate_url_rules, create_rules_df
from tests.comparing import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.llm.corpora import table

PAGE_SCHEMA = "page_id long, url string"


def judged(url: str, rules: list[tuple[str, str]]) -> tuple:
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matches = []
    for verdict, rule in rules:
        rule_host, slash, rule_path = rule.partition("/")
        if f".{host}".endswith(f".{rule_host}") and path.startswith(slash + rule_path):
            matches.append((len(rule), len(rule_host), verdict, rule))
    *_, verdict, rule = max(matches, default=(ALLOW, None))
    return host, path, rule, verdict


def test_url_verdicts_match_known_examples(spark):
    long_host = "a." * 20_000 + "com"
    long_path = "/de/" + "x" * 200_000
    cases = {
        "https://WWW.Example.ORG/es/1?q=/en/#x": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org": ("example.org", "", None, ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
        "x://\u00c4.Com/de/a://b\nc": ("\u00c4.com", "/de/a://b\nc", "com/de/", BLOCK),
        f"x://{long_host}{long_path}": (long_host, long_path, "com/de/", BLOCK),
        "file:///de/": ("", "/de/", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [*enumerate(cases), (None, "")]
    result = evaluate_url_rules(
        table(spark, rows + rows[:2], PAGE_SCHEMA),
        create_rules_df(spark, queries.URL_RULES),
    )
    assert collect_sorted_rows(result) == sort_rows(
        (page_id, *cases[url]) for page_id, url in rows
    )


@pytest.mark.parametrize(
    "settings",
    [{"prefix_bytes": 1}, {"broadcast_bytes": 0}],
    ids=["collisions", "shuffled"],
)
def test_large_rule_set_matches_brute_force(spark, settings):
    rng = Random(5)

    def make_address(n_labels: int, n_segments: int) -> str:
        return ".".join(rng.choices("abc", k=n_labels)) + "".join(
            rng.choices(["/", "/x", "/xy"], k=n_segments)
        )

    rules = [
        (rng.choice([ALLOW, BLOCK]), make_address(rng.randint(2, 4), rng.randint(0, 2)))
        for _ in range(150)
    ]
    urls = [
        f"http://{make_address(rng.randint(1, 5), rng.randint(0, 3))}"
        for _ in range(300)
    ]
    invalid_rules = [
        (BLOCK, None),
        (BLOCK, ""),
        (BLOCK, "/x"),
        (None, "a"),
        ("maybe", "a"),
    ]
    result = evaluate_url_rules(
        table(spark, list(enumerate(urls)), PAGE_SCHEMA),
        create_rules_df(spark, rules + invalid_rules),
        **settings,
    )
    assert collect_sorted_rows(result) == [
        (page_id, *judged(url, rules)) for page_id, url in enumerate(urls)
    ]


def test_empty_rules_use_default_and_empty_input_returns_no_rows(spark):
    pages = table(spark, [(1, "http://a/b")], PAGE_SCHEMA)
    assert collect_sorted_rows(
        evaluate_url_rules(pages, create_rules_df(spark, []), default=BLOCK)
    ) == [(1, "a", "/b", None, BLOCK)]
    assert (
        evaluate_url_rules(
            table(spark, [], PAGE_SCHEMA), create_rules_df(spark, queries.URL_RULES)
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.url_verdicts(spark, medium_data), queries.URL_VERDICTS_SQL, medium_data
    )
