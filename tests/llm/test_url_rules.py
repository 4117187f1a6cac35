import random
import re

import pytest

from doorstep.llm.queries import SITE_RULES
from doorstep.llm.url_rules import (
    ALLOW,
    BLOCK,
    NON_CONTENT_RULES,
    Rule,
    index_rules,
    apply_url_rules,
    create_rule_table,
)
from tests.llm.corpora import collect_by_id, with_clashing_columns


def make_pages(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return with_clashing_columns(pages)


def evaluate_urls(spark, urls, rules, **kwargs):
    result = apply_url_rules(
        make_pages(spark, urls), create_rule_table(spark, rules), **kwargs
    )
    rows_by_id = collect_by_id(result, "page_id")
    return [rows_by_id[page_id] for page_id in range(len(urls))]


def rule_matches(rule, url):
    start_anchor, body, end_anchor = re.fullmatch(
        r"(\|{0,2})(.*?)(\|?)", rule.pattern
    ).groups()
    wildcards = {"*": ".*", "^": r"(?:[^\w.%-]|$)"}
    regex = {"": "", "|": "^", "||": r"^([^/?#]*\.)?"}[start_anchor]
    regex += "".join(wildcards.get(c, re.escape(c)) for c in body) + "$" * len(
        end_anchor
    )
    return re.search(regex, url, re.A if rule.match_case else re.A | re.I)


def test_site_rules_match_subdomains_and_prefer_longest_pattern(spark):
    expected = {
        "http://a.com/x": ("a.com", "/x", "com/", ALLOW),
        "http://com/": ("com", "/", "com/", ALLOW),
        "http://a.com": ("a.com", "", None, ALLOW),
        "http://a.com?b/": ("a.com", "", None, ALLOW),
        "HTTP://É.Example.COM/en/a#b?c": (
            "É.example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, ALLOW),
        "http://a.org/b.net/es/?u=http://a.net/fr/": (
            "a.org",
            "/b.net/es/",
            None,
            ALLOW,
        ),
        "://a\n.net/fr/\n": ("a\n.net", "/fr/\n", "net/fr/", BLOCK),
        "a.net/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = evaluate_urls(spark, list(expected), SITE_RULES)
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        expected.values()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_indexed_lookup_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(3)
    parts = ["ab", "a", "B", "abc", "7", "/", ".", "-", "?", "+", "(", "é", "\\"]

    def generate_pattern():
        body = "".join(rng.choices([*parts, "*", "^"], k=rng.randint(2, 5)))
        return rng.choice(["", "", "|", "||"]) + body + rng.choice(["", "", "|"])

    rules = [
        Rule(
            f"r{n:03d}",
            generate_pattern(),
            rng.choice([ALLOW, BLOCK]),
            n % 2,
            n % 3 == 0,
        )
        for n in range(150)
    ]
    urls = [
        "ab.a/" + "".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(700)
    ]

    def find_best_rule(url):
        matching_rules = [rule for rule in rules if rule_matches(rule, url)]
        ranked = sorted(
            (-r.priority, -len(r.pattern), r.verdict, r.name) for r in matching_rules
        )
        return ranked[0][-1] if ranked else None

    rows = evaluate_urls(
        spark, [f"http://{url}" for url in urls], rules, broadcast_bytes=broadcast_bytes
    )
    assert [row.rule for row in rows] == list(map(find_best_rule, urls))
    assert len({row.rule for row in rows}) > 10


def test_rules_are_indexed_by_rarest_complete_token(spark):
    pages = make_pages(
        spark, ["http://shop.example/cart/", *["http://shop.example/a"] * 3]
    )
    rules = [
        Rule("a", "||shop.example/cart/"),
        Rule("b", "||shop.*cart/"),
        Rule("c", "cart"),
    ]
    index = index_rules(create_rule_table(spark, rules), pages)
    assert dict(index.select("name", "token").collect()) == {
        "a": "cart",
        "b": "shop",
        "c": "",
    }


def test_non_content_is_blocked_even_at_end_of_long_url(spark):
    paths = ["login?x", "loginov", "help/en/login", "a/" * 100_000 + "SETUP.EXE"]
    rows = evaluate_urls(
        spark, [f"http://a.org/{path}" for path in paths], NON_CONTENT_RULES
    )
    assert [row.verdict for row in rows] == [BLOCK, ALLOW, ALLOW, BLOCK]


def test_handles_nulls_duplicates_and_empty_input(spark):
    rules = [
        Rule("x", None),
        Rule("y", "/a", None),
        *[Rule(None, "/b", BLOCK, None, None)] * 2,
    ]
    pages = make_pages(spark, ["http://h/a", "http://h/b"])
    result = apply_url_rules(pages.union(pages), create_rule_table(spark, rules))
    assert sorted(row.verdict for row in result.collect()) == [ALLOW, BLOCK]
    assert not re.search(
        "Python|Arrow|Nested", result._jdf.queryExecution().simpleString()
    )
    assert evaluate_urls(spark, ["http://h/a"], [], default=BLOCK)[0].verdict == BLOCK
    assert evaluate_urls(spark, [], SITE_RULES) == []
