"""Fuzzy matching of unknown codes to catalog articles by description.

Two descriptions match when their word sets have a Jaccard similarity of at least 0.8. Only sets
that share a signature are compared, and identical sets are compared once for all their codes.

Nearly all sets are short. Their signatures cover every subset that could be the intersection with
a match, paired with the number of remaining words in the catalog description. Two short sets share
a signature if and only if they match, so the join produces no false candidates.

Long sets have too many subsets, so they use prefix filtering on their rarest words. The prefix has
one more word than a match may omit, so every match contains at least one of them. There are no
false negatives at any length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    col,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    struct,
    transform,
    when,
    xxhash64,
)

from quayside.analytics.catalog import clean_catalog
from quayside.distributed.joins import join_group_aggregates, lookup_join
from quayside.distributed.metrics import materialize_and_count
from quayside.distributed.scratch import materialize, run_concurrently
from quayside.distributed.sizing import repartition_small_input
from quayside.functions.text import strip_to_null, words

# A match may omit one word in five, so at most two from a set of up to 14 words.
_MAX_SHORT_SET_SIZE = 14
# The smallest set that can match a long one: 80% of 15 words.
_MIN_LONG_SET_SIZE = 12

_WORD_SET_COLUMNS = ("left_words", "right_words")


def get_catalog_descriptions(catalog: DataFrame) -> DataFrame:
    """Return the lexicographically smallest non-blank ``description`` for each catalog code."""
    return (
        clean_catalog(catalog)
        .groupBy(col("article_code").alias("catalog_code"))
        .agg(F.min(strip_to_null("article_description")).alias("description"))
    )


def match_descriptions(
    unknown_articles: DataFrame, catalog_articles: DataFrame
) -> DataFrame:
    """Return matching ``article_code`` and ``catalog_code`` pairs with their ``similarity``."""
    left, right = run_concurrently(
        unknown_articles.sparkSession,
        lambda: _build_word_sets(unknown_articles, "article_code", "left_words"),
        lambda: _build_word_sets(catalog_articles, "catalog_code", "right_words"),
    )
    short_candidates, long_candidates = run_concurrently(
        unknown_articles.sparkSession,
        lambda: _find_short_set_candidates(left, right),
        lambda: _find_long_set_candidates(left, right),
    )
    candidates = short_candidates.unionByName(long_candidates)
    intersection_size = F.size(array_intersect("left_words", "right_words"))
    union_size = F.size("left_words") + F.size("right_words") - intersection_size
    matches = materialize(
        candidates.filter(5 * intersection_size >= 4 * union_size)
        .select(
            "left_words",
            "right_words",
            (intersection_size / union_size).alias("similarity"),
        )
        .distinct()
    )
    article_matches = materialize(
        lookup_join(left, matches, ["left_words"], "inner", ["article_code"])
    )
    return lookup_join(
        right, article_matches, ["right_words"], "inner", ["catalog_code"]
    ).select("article_code", "catalog_code", "similarity")


def _build_word_sets(articles: DataFrame, code_col: str, words_col: str) -> DataFrame:
    word_sets = materialize(
        articles.select(code_col, words("description").alias(words_col))
    )
    return word_sets.filter(F.size(words_col) > 0)


def _find_short_set_candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Find pairs of short word sets that share a subset large enough to match."""
    # An intersection of n words allows at most n/4 unshared words across both sets.
    max_extra_words = f"least((size(left_words) - n_other) DIV 4 - n_other, {_MAX_SHORT_SET_SIZE // 5})"
    extra_word_counts = expr(f"explode(sequence(0, int({max_extra_words})))")
    left_signatures = materialize(
        _build_signatures(left, "left_words").withColumn("n_other", extra_word_counts)
    )
    right_signatures = _build_signatures(right, "right_words")
    candidates = lookup_join(
        right_signatures,
        left_signatures,
        ["signature", "n_other"],
        "inner",
        ["right_words"],
    )
    return candidates.select(*_WORD_SET_COLUMNS)


def _find_long_set_candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Find candidate pairs with at least one long set, using prefix and positional filtering."""
    sides = (
        df.filter(F.size(side) >= _MIN_LONG_SET_SIZE)
        .select(lit(side), side)
        .toDF("side", "words")
        for side, df in zip(_WORD_SET_COLUMNS, (left, right))
    )
    with_ids = (
        DataFrame.union(*sides)
        .distinct()
        .withColumn("id", monotonically_increasing_id())
    )
    word_sets, n_long = materialize_and_count(
        with_ids, f"size(words) > {_MAX_SHORT_SET_SIZE}"
    )
    sets_by_side = [
        word_sets.filter(col("side") == side).select("id", "words")
        for side in _WORD_SET_COLUMNS
    ]
    if not n_long:
        return word_sets.limit(0).select("words", "words").toDF(*_WORD_SET_COLUMNS)

    tokens = word_sets.selectExpr("side", "id", "explode(words) AS word")
    prefixes = materialize(
        join_group_aggregates(
            tokens, tokens.groupBy("word").count(), ["word"], "count", "inner", ["id"]
        )
        .groupBy("side", "id")
        .agg(expr("sort_array(collect_list(struct(count, word))).word AS words"))
        .selectExpr(
            "side",
            "id",
            "size(words) AS size",
            "posexplode(slice(words, 1, int(size(words) DIV 5) + 1)) AS (place, word)",
        )
    )
    left_prefixes, right_prefixes = (
        prefixes.filter(col("side") == side).select("word", struct("*").alias(name))
        for side, name in zip(_WORD_SET_COLUMNS, ("probe", "offer"))
    )
    # The words remaining in each set at the first shared word give an upper bound on the overlap.
    max_overlap = "least(probe.size - probe.place, offer.size - offer.place)"
    pairs = materialize(
        lookup_join(right_prefixes, left_prefixes, ["word"], "inner", ["offer"])
        .filter(f"greatest(probe.size, offer.size) > {_MAX_SHORT_SET_SIZE}")
        .filter(f"9 * {max_overlap} >= 4 * (probe.size + offer.size)")
        .selectExpr("probe.id AS left_id", "offer.id AS right_id")
        .distinct()
    )
    pairs = lookup_join(
        pairs,
        sets_by_side[0].toDF("left_id", _WORD_SET_COLUMNS[0]),
        ["left_id"],
        "inner",
        ["right_id"],
    )
    pairs = lookup_join(
        pairs,
        sets_by_side[1].toDF("right_id", _WORD_SET_COLUMNS[1]),
        ["right_id"],
        "inner",
        ["left_id"],
    )
    return pairs.select(*_WORD_SET_COLUMNS)


def _build_signatures(word_sets: DataFrame, words_col: str) -> DataFrame:
    """Build subset signatures for each distinct short set, with the number of words each omits."""
    word_set = col(words_col)
    size = F.size(words_col)

    def hash_without(*omitted_words: Column) -> Column:
        return xxhash64(array_except(word_set, array(*omitted_words)))

    def hash_without_pairs(word: Column, index: Column) -> Column:
        return transform(
            F.slice(word_set, index + 2, size),
            lambda other_word: hash_without(word, other_word),
        )

    signatures_by_omitted_count = array(
        array(xxhash64(word_set)),
        when(size >= 5, transform(word_set, lambda word: hash_without(word))),
        when(size >= 10, flatten(transform(word_set, hash_without_pairs))),
    )
    return (
        repartition_small_input(
            word_sets.filter(size <= _MAX_SHORT_SET_SIZE).select(words_col).distinct()
        )
        .select(
            words_col,
            posexplode_outer(signatures_by_omitted_count).alias(
                "n_other", "signatures"
            ),
        )
        .select(words_col, "n_other", explode("signatures").alias("signature"))
    )
