"""Tests for distributed directory listing and incremental file discovery from checkpoints."""

import os
import random
from itertools import product

import pytest
from pyspark.errors import PythonException

from quayside.sources.landing import list_new_files, list_files
from tests.support.builders import write_files
from tests.support.compare import local, values
from tests.support.scans import capture_stages


def test_deep_directory_tree_is_listed_in_parallel(spark, tmp_path):
    prefix = "/".join(["down"] * 20)
    names = {
        f"{prefix}/{'/'.join(segments)}/file" for segments in product("abc", repeat=6)
    }
    hidden = {f"{prefix}/_hidden/file", f"{prefix}/a/.file"}
    root = write_files(tmp_path, dict.fromkeys(names | hidden, b""))
    listings = []
    stages = capture_stages(spark, lambda: listings.append(list_files(spark, root)))
    assert sorted(map(local, values(listings[0], "path"))) == sorted(
        map(tmp_path.joinpath, names)
    )
    n_entries = sum(stage.outputRecords() for stage in stages)
    assert (
        sum(stage.outputRecords() for stage in stages if stage.numTasks() == 1)
        < n_entries / 20
    )


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(PythonException, match="nowhere"):
        list_files(spark, f"{tmp_path}/nowhere")


def test_incremental_listing_skips_unchanged_directories_and_known_files(
    spark, tmp_path
):
    root = write_files(
        tmp_path, {f"{feed}/{n}": b"" for feed in "NS" for n in range(50)}
    )
    for path in [*tmp_path.rglob("*"), tmp_path]:
        os.utime(path, (0, 1_000))
    initial = list_new_files(spark, root)
    unchanged = list_new_files(spark, root, initial.positions)
    assert (initial.n_files, unchanged.n_files, unchanged.n_listed) == (100, 0, 0)

    write_files(tmp_path, {"N/late": b"x", "N/early": b"", "N/week/day/file": b""})
    os.utime(tmp_path / "N/early", (0, 5))
    changed = list_new_files(spark, root, unchanged.positions)
    assert values(changed.files, "feed", "file_name", "is_doubtful") == [
        ("N", name, False) for name in ("early", "file", "late")
    ]
    assert changed.n_listed == 53 + 2
    assert values(changed.positions, "below") == [
        "",
        "/N",
        "/N/week",
        "/N/week/day",
        "/S",
    ]


def test_incremental_listing_finds_all_new_files_after_random_changes(spark, tmp_path):
    rng, positions, previous_files = random.Random(3), None, set()
    for _ in range(10):
        for name in rng.sample(
            sorted(previous_files), min(len(previous_files), rng.randrange(4))
        ):
            (tmp_path / name).unlink()
        for _ in range(rng.randrange(30)):
            name = f"{rng.choice(['N', 'S', 'S/week'])}/{rng.randrange(60)}"
            write_files(tmp_path, {name: b""})
            os.utime(tmp_path / name, (0, rng.choice([1, 1, 2, rng.randrange(2**31)])))
        current_files = {
            str(file.relative_to(tmp_path)) for file in tmp_path.rglob("[0-9]*")
        }
        listing = list_new_files(spark, str(tmp_path), positions)
        found = {
            str(local(path).relative_to(tmp_path)): is_doubtful
            for path, is_doubtful in values(listing.files, "path", "is_doubtful")
        }
        assert (
            current_files - previous_files <= found.keys() <= current_files
            and len(found) == listing.n_files
        )
        assert all(found[name] for name in found.keys() & previous_files)
        positions, previous_files = listing.positions, current_files
