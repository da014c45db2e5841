"""Tests that listing and reading many landing files in tasks returns the same rows as Spark's built-in readers."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import md5

from billfold.domain import AWS, GCP, PROVIDERS
from billfold.operators.validation import InvalidInputError
from billfold.plans.loads import quarantine_invalid_files
from billfold.sources.landing import read_deliveries
from billfold.streaming.refresh import await_load, start_landing_stream
from tests.building import (
    at,
    make_aws_day,
    make_aws_group,
    make_aws_page,
    gcp_line,
    land_gcp_shard,
    land_aws_page,
    may_date,
    values,
)


def get_indexed_files(df):
    """Return the landing files in Spark's file index for `df`."""
    return [path for path in df.inputFiles() if "/file_day=" in path]


def read_source_log_entries(checkpoint_dir):
    """Return the entries in a stream's source logs, all of which Spark holds in memory."""
    log_files = Path(checkpoint_dir).glob("**/sources/*/[0-9]*")
    return [
        entry
        for log_file in log_files
        for entry in log_file.read_text().splitlines()[1:]
    ]


def test_strict_mode_recovery_does_not_track_landing_files_in_memory(
    landing, zones, tmp_path
):
    checkpoint_dir = str(tmp_path / "checkpoint")
    land_aws_page(
        landing, 2, make_aws_page(make_aws_day(1, make_aws_group("1"))), account="first"
    )
    land_aws_page(landing, 2, "", account="first", page=1)
    land_gcp_shard(landing, 2, gcp_line(0, 2), account="second")
    # The malformed line is synthetic test data.
    land_gcp_shard(landing, 3, gcp_line(0, 4), "{broken", account="second")
    with pytest.raises(InvalidInputError, match="2 invalid item"):
        await_load(start_landing_stream(landing, zones, checkpoint_dir, strict=True))
    assert zones.raw.read().isEmpty()
    quarantine_invalid_files(landing, zones)
    await_load(start_landing_stream(landing, zones, checkpoint_dir, strict=True))
    assert values(zones.clean.read(), "source_system", "amount") == [
        ("first", 1),
        ("second", 2),
    ]
    assert zones.set_aside.read().count() == 3
    assert not [
        entry
        for entry in read_source_log_entries(checkpoint_dir)
        if "/file_day=" in entry
    ]
    assert not get_indexed_files(read_deliveries(landing, PROVIDERS))


def test_stream_checkpoints_page_manifests_and_resumes_from_unread_pages(
    landing, zones, tmp_path
):
    checkpoint_dir = str(tmp_path / "checkpoint")
    page = make_aws_page(make_aws_day(1, make_aws_group("1")))
    for account_index in range(100):
        land_aws_page(landing, 2, page, account=f"account {account_index}")
    start_landing_stream(
        landing, zones, checkpoint_dir, providers=[AWS]
    ).awaitTermination()
    assert 0 < len(read_source_log_entries(checkpoint_dir)) <= 16

    land_aws_page(landing, 2, page, account="late")
    land_aws_page(landing, 2, "", account="late", page=1)
    query = start_landing_stream(
        landing, zones, checkpoint_dir, providers=[AWS], max_files=1
    )
    query.awaitTermination()
    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [1, 1]
    assert zones.raw.read().count() == zones.clean.read().count() == 101
    assert values(zones.quarantine.read(), "source_system", "reason") == [
        ("late", "bad_payload")
    ]


def test_task_reader_matches_spark_on_small_shards_and_delegates_large_shards(landing):
    # All file contents are synthetic test data, including the invalid UTF-8.
    shards = {
        "ends.json": b"\xef\xbb\xbfa\r\nb\rc\n\n\xef\xbb\xbfd\x0b\xe2\x80\xa8\xff",
        "odd + 100%.json": b"e\n",
        "empty.json": b"",
        "_unfinished": b"f\n",
        ".hidden": b"g\n",
        "packed [1].json.gz": gzip.compress(b"h\ni\n"),
        "large.json": (b"j" * 2**20 + b"\n") * 17,
    }
    for account in ("", "a/b é+%41"):
        delivery_dir = Path(landing.delivery_dir(GCP, may_date(2), account, at(2)))
        delivery_dir.mkdir(parents=True)
        for file_name, content in shards.items():
            (delivery_dir / file_name).write_bytes(content)
    columns = (
        "provider",
        "source_system",
        "delivered_at",
        "file_day",
        "file_name",
        md5("payload"),
    )
    lines_df = landing.read(GCP)
    assert values(lines_df, *columns) == values(
        landing.read(GCP, may_date(2)), *columns
    )
    assert lines_df.count() == 2 * (5 + 1 + 2 + 17)
    assert len(get_indexed_files(lines_df)) == 2 * 2
