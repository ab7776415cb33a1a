"""Tests for ties and boundary cases in queries over landed files, listings and manifests."""

import json
from datetime import date, timedelta
from quayside.queries import past_runs
from quayside.sources.manifests import REQUIRED_KEYS
from tests.support.builders import make_extract, make_january_timestamp, write_tables
from tests.support.compare import values

ONE_MICROSECOND = timedelta(microseconds=1)


def make_listing_entry(
    entry_id,
    name,
    area="work",
    folder=None,
    modified_at=make_january_timestamp(1),
    folder_modified_at=None,
    feed="N",
) -> tuple:
    return entry_id, feed, area, folder, name, 0, modified_at, folder_modified_at


def manifest(manifest_id: int, day: int = 1, **overrides) -> tuple:
    body = dict.fromkeys([*REQUIRED_KEYS["completed"], "a3_path"]) | overrides
    return (
        manifest_id,
        "N",
        "manifest.json",
        make_january_timestamp(day),
        json.dumps(body),
    )


def test_manifest_must_be_single_json_object_with_default_session_config(
    spark, tmp_path
):
    default_session = spark.newSession()
    valid_body = manifest(0, total_rows=1)[-1]
    default_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    # The first two bodies are intentionally malformed.
    bodies = [
        f'{valid_body},"x":1',
        f'{valid_body},"end":1}}garbage',
        f'{valid_body[:-1]}, "total_rows": 2}}',
    ]
    rows = [
        (*manifest(manifest_id)[:-1], body) for manifest_id, body in enumerate(bodies)
    ]
    validation_df = past_runs.manifest_validation(
        default_session, write_tables(tmp_path, run_manifests=rows)
    )
    assert values(validation_df, "status", "total_rows") == [
        *[("unreadable", None)] * 2,
        ("valid", 2),
    ]
