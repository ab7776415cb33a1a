import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from typing import NamedTuple

import pytest

from quayside.llm import fp_growth, queries, urls
from quayside.llm.urls import ALLOW, BLOCK
from tests.llm.support import read_sample_table, table, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


class Rule(NamedTuple):
    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float

    def rank(self) -> tuple:
        return (
            -self.confidence,
            -self.support,
            len(self.tokens),
            sorted(self.tokens),
            self.verdict,
        )

    def as_matched(self) -> tuple:
        return " ".join(sorted(self.tokens)), self.verdict, self.confidence


def collect_rules(mined_rules: urls.MinedRules) -> list[Rule]:
    rows = mined_rules.rules.select(
        "rule_tokens", "verdict", "confidence", "support"
    ).collect()
    return sorted(
        (Rule(frozenset(tokens), *rest) for tokens, *rest in rows), key=Rule.rank
    )


def collect_matches(mined_rules: urls.MinedRules, baskets: list) -> list[tuple | None]:
    rows = [(n, sorted(tokens)) for n, tokens in enumerate(baskets)]
    matched_df = mined_rules.match(
        table(mined_rules.rules.sparkSession, rows, "n long, tokens array<string>")
    )
    return [row[2:] if row[2] else None for row in sorted(collect_rows(matched_df))]


def brute_force_rules(
    examples: list[tuple[set, bool]], min_support_count: float, min_confidence: float
) -> list[Rule]:
    """Return all association rules that meet the support and confidence thresholds, best first."""
    verdict_counts = defaultdict(Counter)
    for (tokens, blocked), n in Counter((frozenset(t), b) for t, b in examples).items():
        for size in range(len(tokens)):
            for itemset in combinations(sorted(tokens), size + 1):
                verdict_counts[itemset][BLOCK if blocked else ALLOW] += n
    rules = (
        Rule(frozenset(itemset), verdict, n / counts.total(), n / len(examples))
        for itemset, counts in verdict_counts.items()
        for verdict, n in counts.items()
        if n >= min_support_count and n / counts.total() >= min_confidence
    )
    return sorted(rules, key=Rule.rank)


def find_best_rule(rules: list[Rule], tokens: set) -> tuple | None:
    return next((rule.as_matched() for rule in rules if rule.tokens <= tokens), None)


def test_longest_listed_rule_takes_precedence_for_edge_case_urls(spark):
    cases = [
        (
            "https://A.Example.COM/en/1?x#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com?/en/", "example.com", "", None, ALLOW),
        ("x\n://net/fr/a://b\nc#d", "net", "/fr/a://b\nc", "net/fr/", BLOCK),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, ALLOW),
        (
            "http://a.net/es/" + "x/" * 50_000,
            "a.net",
            "/es/" + "x/" * 50_000,
            "net/es/",
            BLOCK,
        ),
        *[(url, "", "", None, ALLOW) for url in (None, None, "", "example.com/en/")],
    ]
    pages_df = table(spark, [case[:1] for case in cases], "url string")
    input_df = with_conflicting_columns(pages_df, "host rule tokens row best")
    empty_df = table(spark, [], LABELLED_URLS_SCHEMA)
    classified_df = urls.classify_urls(
        input_df, queries.LISTED_URLS, urls.mine_rules(empty_df)
    )
    assert_same_rows(
        collect_rows(classified_df.select("url", "host", "path", "rule", "verdict")),
        cases,
    )


def test_mines_token_pair_when_neither_token_is_predictive_alone(harsh_spark):
    examples = [
        (f"http://{site}.test/{page}/{n}", (site, page) == ("free", "bets"))
        for site in ("free", "news")
        for page in ("bets", "books")
        for n in range(30)
    ]
    examples += [("http://rare.test/", True)] * 9 + [
        (None, True),
        ("http://free.test/bets", None),
    ]
    input_df = with_conflicting_columns(
        table(harsh_spark, examples, LABELLED_URLS_SCHEMA),
        "example tokens token label n",
    )
    mined_rules = urls.mine_rules(input_df)
    assert [rule for rule in collect_rules(mined_rules) if rule.verdict == BLOCK] == [
        Rule(frozenset({"host:free", "path:bets"}), BLOCK, 1.0, 30 / 129)
    ]
    cases = [
        ("https://all-free.other/de/Bets.html", BLOCK),
        ("https://free.listed/bets", ALLOW),
        ("https://bets.other/free", ALLOW),
        ("http://rare.test/", ALLOW),
    ]
    pages_df = table(harsh_spark, [case[:1] for case in cases], "url string")
    classified_df = urls.classify_urls(pages_df, {"listed/": ALLOW}, mined_rules)
    assert_same_rows(collect_rows(classified_df.select("url", "verdict")), cases)


def test_rule_count_is_bounded_for_duplicate_long_urls(spark):
    url = "http://spam.test/" + "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    examples = [(url, True), ("http://fine.test/", False)] * 50
    rules = collect_rules(urls.mine_rules(table(spark, examples, LABELLED_URLS_SCHEMA)))
    assert {rule.verdict for rule in rules} == {ALLOW, BLOCK} and len(rules) <= 16


def test_confidence_counts_all_tokens_of_long_urls(spark):
    short_url = "http://spam.test/shop"
    long_url = "http://fine.test/a/b/c/d/e/f/g/h/shop"
    mined_rules = urls.mine_rules(
        table(
            spark,
            [(short_url, True)] * 20 + [(long_url, False)] * 60,
            LABELLED_URLS_SCHEMA,
        )
    )
    assert collect_matches(
        mined_rules, [{"host:test", "path:shop"}, {"host:spam"}]
    ) == [
        None,
        ("host:spam", BLOCK, 1.0),
    ]
    assert Rule(frozenset({"host:spam"}), BLOCK, 1.0, 0.25) in collect_rules(
        mined_rules
    )


def test_mines_rule_for_frequent_host_with_long_common_prefix(spark):
    common_prefix = "http://www.big.test/a/b/c/d/e/f/g/h"
    examples = [(f"{common_prefix}/news", False)] * 490 + [
        (f"{common_prefix}/casino", True)
    ] * 10
    examples += [("http://other.example/casino", n < 10) for n in range(60)]
    examples += [("http://other.example/news", n < 430) for n in range(940)]
    mined_rules = urls.mine_rules(table(spark, examples, LABELLED_URLS_SCHEMA))
    rules = [
        Rule(frozenset({token, "path:casino"}), BLOCK, 1.0, 10 / 1500)
        for token in ("host:big", "path:a", "path:h")
    ]
    assert collect_matches(mined_rules, [rule.tokens for rule in rules]) == list(
        map(Rule.as_matched, rules)
    )
    assert rules[0] in collect_rules(mined_rules)


def test_mines_rules_with_long_antecedents(spark):
    words = "abcdefghijk"
    examples = [("http:///" + "/".join(words), True)] * 10
    examples += [
        ("http:///" + "/".join(subset), False) for subset in combinations(words, 10)
    ] * 5
    mined_rules = urls.mine_rules(table(spark, examples, LABELLED_URLS_SCHEMA))
    assert collect_rules(mined_rules) == [
        Rule(frozenset(f"path:{word}" for word in words), BLOCK, 1.0, 10 / 65),
        *(Rule(frozenset({f"path:{word}"}), ALLOW, 50 / 60, 50 / 65) for word in words),
    ]


def test_co_occurring_tokens_do_not_cause_combinatorial_explosion(spark):
    words = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    examples = [
        ("http:///" + "/".join(subset), True) for subset in combinations(words, 63)
    ]
    examples += [("http:///" + "/".join(words), False)]
    mined_rules = urls.mine_rules(table(spark, examples, LABELLED_URLS_SCHEMA))
    assert [rule.tokens for rule in collect_rules(mined_rules)] == [
        {f"path:{word}"} for word in words
    ]


@pytest.mark.parametrize(
    "seed, min_confidence, max_subsets",
    [(0, 0.8, 2**20), (1, 0.8, 300), (2, 0.4, 2**20)],
)
def test_long_url_classification_matches_brute_force(
    harsh_spark, monkeypatch, seed, min_confidence, max_subsets
):
    rng = random.Random(seed)
    labelled_words = []
    subset_counts = []
    for _ in range(150):
        words = "m" + "".join(rng.sample(["al", "bk", *"cdefghij"], rng.randint(7, 8)))
        labelled_words.append(
            (words, (("c" in words) != ("a" in words)) != (rng.random() < 0.1))
        )
    examples = [
        ({f"path:{word}" for word in words}, blocked)
        for words, blocked in labelled_words
    ]
    rules = brute_force_rules(examples, 10, min_confidence)

    def record_subset_counts(paths_df, *key_columns):
        counts = (
            paths_df.selectExpr(*key_columns, "pow(2, size(path)) AS n")
            .groupBy(*key_columns)
            .sum("n")
            .collect()
        )
        subset_counts.extend(counts)
        return paths_df

    monkeypatch.setattr(fp_growth, "deal_out", record_subset_counts)
    pages_df = table(
        harsh_spark,
        [("http:///" + "/".join(w), b) for w, b in labelled_words],
        LABELLED_URLS_SCHEMA,
    )
    mined_rules = urls.mine_rules(
        pages_df, min_confidence=min_confidence, max_subsets=max_subsets
    )
    assert max(n_subsets for *_, n_subsets in subset_counts) <= max_subsets
    assert any(len(items) > 2 for items, *_ in subset_counts) == (max_subsets == 300)

    tokens = [f"path:{word}" for word in "abcdefghijklm"]
    baskets = [
        set(itemset) for size in range(14) for itemset in combinations(tokens, size)
    ]
    assert collect_matches(mined_rules, baskets) == [
        find_best_rule(rules, basket) for basket in baskets
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], LABELLED_URLS_SCHEMA)
    assert urls.classify_urls(empty_df, {}, urls.mine_rules(empty_df)).collect() == []


def brute_force_verdicts(data_dir: str) -> list[tuple]:
    label_rows = read_sample_table(data_dir, "labels", "doc_id", "quality", "toxic")
    labels = {
        doc_id: not quality or bool(toxic) for doc_id, quality, toxic in label_rows
    }
    pages = []
    for page_id, url in read_sample_table(data_dir, "pages", "page_id", "url"):
        address, _, query = url.partition("://")[2].partition("#")[0].partition("?")
        host, slash, path = address.partition("/")
        host_parts = host.lower().split(".")
        url_suffixes = [
            ".".join(host_parts[i:]) + slash + path for i in range(len(host_parts))
        ]
        matching_rules = (
            r
            for r in queries.LISTED_URLS
            for suffix in url_suffixes
            if suffix.startswith(r)
        )
        if rule := max(matching_rules, key=len, default=None):
            labels[page_id] = queries.LISTED_URLS[rule] == BLOCK
        tokens = {
            f"{component}:{'0' if word.isdigit() else word}"
            for component, text in {"host": host, "path": path, "query": query}.items()
            for word in re.findall("[a-z]+|[0-9]+", text.lower())
        }
        pages.append((tokens, page_id, host.lower(), slash + path, rule))
    examples = [
        (tokens, labels[page_id]) for tokens, page_id, *_ in pages if page_id in labels
    ]
    rules = brute_force_rules(examples, max(10, 0.002 * len(examples)), 0.8)
    decisions = []
    for tokens, *page in pages:
        mined_rule, verdict, confidence = find_best_rule(rules, tokens) or (
            None,
            ALLOW,
            None,
        )
        decisions.append(
            (*page, queries.LISTED_URLS.get(page[-1], verdict), mined_rule, confidence)
        )
    return decisions


def test_url_report_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    actual = collect_rows(queries.report_url_decisions(spark, data_dir))
    assert_same_rows(actual, brute_force_verdicts(data_dir))


def test_url_report_blocks_page_matched_only_by_mined_rule(spark, tmp_path):
    listed_urls = [f"http://{site}.net/es/" for site in "abcdefghijkl"] + [
        "http://a.com/es/"
    ] * 12
    pages = list(enumerate([*listed_urls, "http://z.net:8080/es/", "http://z.org/es/"]))
    table(spark, pages, "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    labels_df = table(spark, [(99, 1, 0)], "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    actual = sorted(collect_rows(queries.report_url_decisions(spark, str(tmp_path))))
    assert [row[3:6] for row in actual[-2:]] == [
        (None, BLOCK, "host:net"),
        (None, ALLOW, None),
    ]
    assert_same_rows(actual, brute_force_verdicts(str(tmp_path)))
