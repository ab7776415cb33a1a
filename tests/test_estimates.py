"""Tests comparing approximate aggregates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow as pa

from quayside.analytics.quality import sample_for_review
from quayside.queries import history
from tests.support.compare import collect_rows, run_reference_sql, values


def test_approx_distinct_assets_are_within_three_percent(source):
    exact_rows = run_reference_sql("exact_distinct_assets", source[1]).fetchall()
    exact = {row[:2]: row[2:] for row in exact_rows}
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(history.approx_distinct_assets(*source))
    }
    assert estimated.keys() == exact.keys()
    for key, (n_lines, n_assets) in exact.items():
        assert estimated[key][0] == n_lines
        assert abs(estimated[key][1] - n_assets) <= max(0.03 * n_assets, 1)


def test_price_quantiles_are_observed_values_within_rank_tolerance(source):
    exact = dict(run_reference_sql("family_prices", source[1]).fetchall())
    estimated = collect_rows(history.approx_price_quantiles(*source))
    assert sorted(row[0] for row in estimated) == sorted(exact)
    for family, n, min_price, *quantiles, max_price in estimated:
        prices = exact[family]
        assert (n, min_price, max_price) == (len(prices), prices[0], prices[-1])
        assert quantiles == sorted(quantiles)
        for q, price in zip((0.5, 0.9, 0.99), quantiles):
            low_rank = bisect_left(prices, price)
            high_rank = bisect_right(prices, price)
            assert (
                low_rank < high_rank
                and low_rank <= (q + 0.01) * n
                and high_rank >= (q - 0.01) * n
            )


def test_sample_has_exact_stratum_sizes_and_no_position_bias(source):
    checked_lines = run_reference_sql("check_import_rows", source[1]).select(
        "line_id, batch_id, severity"
    )
    strata = defaultdict(list)
    for line_id, *stratum in sorted(checked_lines.fetchall()):
        strata[tuple(stratum)].append(line_id)
    sizes = {
        key: min(len(ids), max(5, math.ceil(len(ids) / 50)))
        for key, ids in strata.items()
    }

    sample = collect_rows(history.review_sample(*source))
    assert len(set(sample)) == len(sample)
    assert Counter(row[1:3] for row in sample) == sizes
    assert all(row[3:] == (len(strata[row[1:3]]), sizes[row[1:3]]) for row in sample)
    mean_position = fmean(
        (strata[row[1:3]].index(row[0]) + 0.5) / row[3] for row in sample
    )
    assert abs(mean_position - 0.5) < 1 / math.sqrt(len(sample))


def test_sample_depends_on_seed_but_not_row_order(spark, harsh_spark):
    def sample_ids(session, ids, seed=0) -> list[int]:
        lines_df = session.createDataFrame(pa.table({"line_id": list(ids)}))
        checked_df = lines_df.selectExpr(
            "line_id", "1L AS batch_id", "'clean' AS severity"
        )
        return values(sample_for_review(checked_df, seed=seed), "line_id")

    ids = range(900)
    assert (
        sample_ids(harsh_spark, reversed(ids))
        == sample_ids(spark, ids)
        != sample_ids(spark, ids, seed=1)
    )
