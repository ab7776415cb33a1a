"""Test ties and boundary cases in the shipment line and history queries."""

import random
from datetime import date
from itertools import product
from quayside.queries import history
from tests.support.builders import (
    DEFAULT_LISTS,
    make_batch,
    make_delivery,
    make_line,
    write_tables,
)
from tests.support.compare import collect_rows


def make_single_batch_tables(lines: list[dict]) -> dict:
    return {
        "shipment_lines": make_batch(1, lines),
        "extract_batches": [make_delivery(1)],
    }


def make_kit_line(article: str | None, serial: str, kit: str, kit_serial: str) -> dict:
    return make_line(article, serial, code_kit=kit, kit_no_serie_lot=kit_serial)


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_description_matches_equal_brute_force_jaccard_across_lengths(source, tmp_path):
    rng = random.Random(0)
    unknown_tokens = {}
    catalog_tokens = {}
    for n_words in [*range(3, 43), 100]:
        words = [f"é{n_words}x{n}" for n in range(n_words)]
        unknown_tokens[f"U{n_words}"] = set(words)
        for n_dropped, n_added in product(
            range(0, n_words // 5 + 2), range(n_words // 4 + 2)
        ):
            shared_words = rng.sample(words, n_words - n_dropped)
            catalog_tokens[f"C{n_words}-{n_dropped}-{n_added}"] = {
                *shared_words,
                *(f"more{n}" for n in range(n_added)),
            }
    lines = [
        make_line(code, art_des1=", ".join(words).upper())
        for code, words in unknown_tokens.items()
    ]
    catalog = [(code, " ".join(words)) for code, words in catalog_tokens.items()]
    data_path = write_tables(
        tmp_path,
        **DEFAULT_LISTS
        | make_single_batch_tables(lines)
        | {"article_catalog": catalog},
    )
    expected = {
        (code, catalog_code, len(words & catalog_words) / len(words | catalog_words))
        for (code, words), (catalog_code, catalog_words) in product(
            unknown_tokens.items(), catalog_tokens.items()
        )
        if 5 * len(words & catalog_words) >= 4 * len(words | catalog_words)
    }
    assert sorted(
        collect_rows(history.description_matches(source[0], data_path))
    ) == sorted(expected)
