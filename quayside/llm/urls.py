"""Classify URLs by listed host and path rules, falling back to rules mined from labelled URLs.

FP-growth finds the sets of URL tokens that predict a verdict with sufficient support and
confidence. A URL is classified by the highest-ranked rule whose tokens it fully contains, as in
Liu, Hsu and Ma, "Integrating Classification and Association Rule Mining" (1998).

Rules stay in a DataFrame regardless of their number, as an inverted index: each rule is keyed by
its rarest token, and a join on that key finds a URL's few candidate rules. URLs with identical
tokens are matched only once, so a hot host adds no extra cost.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from quayside.distributed.joins import join_group_aggregates, lookup_join
from quayside.distributed.metrics import materialize_and_count
from quayside.distributed.scratch import materialize
from quayside.distributed.sizing import repartition_small_input
from quayside.llm.fp_growth import MAX_SUBSETS, mine_class_rules
from quayside.llm.staging import checkpoint_stage

ALLOW, BLOCK = "allow", "block"

# Rank rules by highest confidence, then highest support, then fewest tokens.
_RULE_SORT_KEY = "struct(-confidence, -support, size(rule_tokens))"


@dataclass(frozen=True)
class MinedRules:
    """The materialized result of :func:`mine_rules`.

    Attributes:
        rules: Association rules from ``rule_tokens`` to ``verdict``, with their ``confidence`` and
            ``support`` as fractions. ``key`` is the rule's rarest token. A rule that contains all
            tokens of a higher-ranked rule can never be selected and is pruned.
        tokens: Maps each frequent ``token`` to its canonical ``name``. Tokens that occur in exactly
            the same labelled URLs are equivalent: rules use their shared canonical name, which any
            of them can match.
    """

    rules: DataFrame
    tokens: DataFrame

    def match(self, df: DataFrame) -> DataFrame:
        """Add the best matching rule for each row's distinct ``tokens``, or nulls if none matches.

        Adds ``mined_rule``, ``mined_verdict`` and ``confidence``. ``mined_rule`` contains the row's
        own matching tokens, which also break ties between rules.
        """
        token_lists = df.groupBy("tokens").count()
        token_lists = materialize(
            token_lists.withColumn("list_id", monotonically_increasing_id())
        )
        exploded_tokens = token_lists.select(
            "list_id", explode("tokens").alias("token")
        )
        baskets = (
            lookup_join(exploded_tokens, self.tokens, ["token"], "inner", ["list_id"])
            .groupBy("list_id")
            .agg(sort_array(collect_list(struct("name", "token"))).alias("held"))
            .withColumn("names", array_distinct("held.name"))
        )
        matched_tokens_sql = "transform(rule_tokens, name -> held[int(array_position(held.name, name)) - 1].token)"
        best_rules = (
            _match_baskets_to_rules(materialize(baskets), self.rules)
            .groupBy("list_id")
            .agg(
                expr(
                    f"min(({_RULE_SORT_KEY}, sort_array({matched_tokens_sql}) AS own, verdict, confidence)) AS best"
                )
            )
            .join(token_lists, "list_id")
        )
        packed_rows = df.selectExpr(
            "tokens", "struct(*) AS row", "spark_partition_id() AS split"
        )
        joined = join_group_aggregates(
            packed_rows, best_rules, ["tokens"], "count", "left", ["split"]
        )
        enriched_row = (
            col("row")
            .withField("mined_rule", array_join("best.own", " "))
            .withField("mined_verdict", col("best.verdict"))
            .withField("confidence", col("best.confidence"))
        )
        return joined.select(enriched_row.alias("row")).select("row.*")


def host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct tokens, such as ``host:casino``, with numbers normalized to ``0``."""

    def tokenize(prefix: str, part: Column) -> Column:
        normalized = regexp_replace(lower(part), "[0-9]+", "0")
        words = regexp_extract_all(normalized, lit(r"\p{L}+|0"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    parts = enumerate(("host", "path", "query"), 1)
    return array_distinct(
        concat(
            *(
                tokenize(prefix, _extract_url_part(url, group))
                for group, prefix in parts
            )
        )
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_count: int = 10,
    min_confidence: float = 0.8,
    max_subsets: int = MAX_SUBSETS,
) -> MinedRules:
    """Mine association rules from ``url`` and ``blocked``, ignoring rows where either is null.

    All tokens of every URL are used, with no limit on URL or rule length. The returned rules
    classify any URL the same way as the full set of rules that meet the support and confidence
    thresholds. Duplicate rows are each counted, and other columns are not read.

    Args:
        min_support, min_count: Minimum fraction and number of labelled URLs supporting a rule.
        max_subsets: Limits the work per task; does not affect the result.
    """
    examples, n_examples = materialize_and_count(
        labelled_urls.dropna(subset=["url", "blocked"]).select(
            monotonically_increasing_id().alias("example"),
            url_tokens(col("url")).alias("tokens"),
            "blocked",
        )
    )
    min_support_count = max(min_count, min_support * n_examples, 1)
    example_tokens = examples.select(
        "example", "blocked", explode("tokens").alias("token")
    )
    tokens = materialize(_frequent_tokens(example_tokens, min_support_count))

    def mine_and_prune_rules() -> DataFrame:
        baskets = (
            lookup_join(example_tokens, tokens, ["token"], "inner", ["example"])
            .groupBy("example", col("blocked").alias("label"))
            .agg(expr("sort_array(collect_set((-n, name))).name AS items"))
        )
        rules = materialize(
            mine_class_rules(
                baskets, min_support_count, min_confidence, max_subsets
            ).selectExpr(
                "sort_array(items) AS rule_tokens",
                f"IF(label, '{BLOCK}', '{ALLOW}') AS verdict",
                "confidence",
                f"n / {n_examples} AS support",
                "items[0] AS key",
            )
        )
        rule_baskets = rules.selectExpr(
            "rule_tokens AS names", "verdict AS own", f"{_RULE_SORT_KEY} AS grade"
        )
        dominated_rules = _match_baskets_to_rules(rule_baskets, rules).filter(
            f"struct({_RULE_SORT_KEY}, verdict) < struct(grade, own)"
        )
        dominated_keys = dominated_rules.selectExpr(
            "names AS rule_tokens", "own AS verdict"
        ).distinct()
        return rules.join(dominated_keys, dominated_keys.columns, "anti")

    return MinedRules(
        checkpoint_stage(labelled_urls.sparkSession, mine_and_prune_rules),
        tokens.drop("n"),
    )


def with_listed_rule(pages: DataFrame, listed_rules: Mapping[str, str]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, and any matching ``rule`` with its ``verdict``.

    A URL that is null or lacks ``://`` has an empty host and path.

    Args:
        listed_rules: Maps rules, such as ``example.com/en/``, to verdicts. A rule matches its host
            and all subdomains by path prefix. The longest matching rule takes precedence.
    """
    url = col("url")
    null_string = lit(None).cast("string")
    sorted_rules = sorted(listed_rules, key=lambda rule: (-len(rule), rule))
    rule_cases = (when(_matches_rule(rule), rule) for rule in sorted_rules)
    verdict_cases = (
        when(col("rule") == rule, verdict) for rule, verdict in listed_rules.items()
    )
    return (
        pages.withColumns({"host": host(url), "path": path(url)})
        .withColumn("rule", coalesce(*rule_cases, null_string))
        .withColumn("verdict", coalesce(*verdict_cases, null_string))
    )


def classify_urls(
    pages: DataFrame, listed_rules: Mapping[str, str], mined_rules: MinedRules
) -> DataFrame:
    """Assign each row a ``verdict`` based only on its full ``url``.

    Listed rules take precedence over mined rules, and unmatched URLs are allowed.

    Returns:
        ``pages`` with ``tokens`` and the columns added by :func:`with_listed_rule` and
        :meth:`MinedRules.match`.
    """
    matched = mined_rules.match(pages.withColumn("tokens", url_tokens(col("url"))))
    verdict = coalesce("verdict", "mined_verdict", lit(ALLOW))
    return with_listed_rule(matched, listed_rules).withColumn("verdict", verdict)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)([^#]*)", group)


def _matches_rule(rule: str) -> Column:
    domain, slash, path_prefix = rule.partition("/")
    host_matches = concat(lit("."), "host").endswith(f".{domain}")
    return host_matches & col("path").startswith(slash + path_prefix)


def _frequent_tokens(example_tokens: DataFrame, min_support_count: float) -> DataFrame:
    """Return each frequent ``token`` with its example count ``n`` and canonical ``name``.

    Tokens are equivalent if their example sets have the same size and 128-bit digest. Equivalent
    tokens all occur together in one URL, which bounds the size of the collected list.
    """
    n, n_blocked = count("*"), count_if("blocked")
    digest = array(*(bit_xor(xxhash64(lit(seed), "example")) for seed in range(2)))
    return (
        example_tokens.groupBy("token")
        .agg(n.alias("n"), n_blocked.alias("n_blocked"), digest.alias("digest"))
        .filter(expr("greatest(n_blocked, n - n_blocked)") >= min_support_count)
        .groupBy("n", "digest")
        .agg(F.min("token").alias("name"), collect_list("token").alias("twins"))
        .select(explode("twins").alias("token"), "name", "n")
    )


def _match_baskets_to_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to every rule whose tokens are a subset of the basket's ``names``."""
    keyed_baskets = repartition_small_input(baskets).withColumn("key", explode("names"))
    candidates = lookup_join(keyed_baskets, rules, ["key"], "inner", ["names"])
    return candidates.filter("size(array_except(rule_tokens, names)) = 0")
