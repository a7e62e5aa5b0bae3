"""Compare URL verdicts with hand-written expectations and a regex-based reference."""

import random
import re

import pytest

from tests.llm.corpus import (
    PAGES_SCHEMA,
    create_df,
    ascii_lower,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from visitlake.llm.queries import SITE_RULES, url_verdicts
from visitlake.llm.url_filter import ALLOW, BLOCK, SPAM_PATTERNS, Rule, classify_urls


def collect_verdicts(spark, urls, *rules):
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, enumerate(urls)), "host", "rule", "verdict"
    )
    columns = "page_id", "host", "path", "rule", "verdict", "fallback"
    return [
        row[1:]
        for row in collect_sorted_rows(classify_urls(pages_df, *rules), *columns)
    ]


def reference_verdict(url, rules, fallback_rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(url_match[1]), url_match[2]) if url_match else ("", "")

    def match_glob(glob, text):
        return re.fullmatch(
            re.escape(glob).replace(r"\*", ".*").replace(r"\?", "."), text, re.S
        )

    def find_best_rule(candidates):
        host_matches = [
            rule for rule in candidates if match_glob(f"*.{rule.host}", f".{host}")
        ]
        matching_rules = [
            rule for rule in host_matches if match_glob(f"{rule.path}*", path)
        ]
        return min(
            matching_rules,
            key=lambda r: (-len(r.name), r.verdict == ALLOW, r.name),
            default=None,
        )

    if rule := find_best_rule(rules):
        return host, path, rule.name, rule.verdict, None
    rule = find_best_rule(fallback_rules)
    return host, path, None, rule.verdict if rule else ALLOW, rule and rule.name


def test_site_rules(spark):
    long_path = "/en/" + "x" * 50_000
    cases = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
            None,
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK, None),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK, None),
        "http://net/": ("net", "/", "net/", BLOCK, None),
        "http://example.net?/en/": ("example.net", "", None, ALLOW, None),
        "http://É.org/a.net/?u=x://b.net/": ("É.org", "/a.net/", None, ALLOW, None),
        "http://casino.org/fr/1": ("casino.org", "/fr/1", "org/fr/", ALLOW, None),
        "http://casino.org/en/1": ("casino.org", "/en/1", None, BLOCK, "*casino*"),
        "http://a.org/casino": ("a.org", "/casino", None, ALLOW, None),
        f"x://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
            None,
        ),
        "example.net/de/": ("", "", None, ALLOW, None),
        "": ("", "", None, ALLOW, None),
        None: ("", "", None, ALLOW, None),
    }
    assert (
        collect_verdicts(spark, [*cases, *cases], SITE_RULES) == [*cases.values()] * 2
    )


def test_large_wildcard_rule_set_matches_reference(spark):
    rng = random.Random(1)

    def random_text(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    rules = [
        Rule(
            rng.choice([ALLOW, BLOCK]),
            random_text("abé.*?", 2, 6),
            "/" + random_text("ab😀/*?", 1, 6),
        )
        for _ in range(300)
    ]
    rules.append(Rule(BLOCK, "a" * 70 + "*" + "b" * 70))
    urls = [
        f"http://{random_text('aAbé.', 0, 7)}/{random_text('ab😀/', 0, 8)}"
        for _ in range(600)
    ]
    urls.append(f"http://{'a' * 80}{'b' * 80}")
    expected = [reference_verdict(url, rules[100:], rules[:100]) for url in urls]
    assert collect_verdicts(spark, urls, rules[100:], rules[:100]) == expected
    assert len({row[2] for row in expected}) > 20


def test_handles_empty_rules_and_input_and_rejects_invalid_verdict(spark):
    assert collect_verdicts(spark, ["http://a/"], [], [], BLOCK) == [
        ("a", "/", None, BLOCK, None)
    ]
    assert collect_verdicts(spark, [], SITE_RULES) == []
    with pytest.raises(ValueError, match="maybe"):
        collect_verdicts(spark, [], [Rule("maybe", "net")])


def test_query_matches_reference_on_sample_data(spark, data_root):
    pages = sorted(sample_rows(data_root, "pages", "page_id", "url"))
    expected = [
        (page_id, *reference_verdict(url, SITE_RULES, SPAM_PATTERNS))
        for page_id, url in pages
    ]
    assert collect_sorted_rows(url_verdicts(spark, f"{data_root}/sf0.001")) == expected
