"""Tests that export shards written directly by tasks to a mounted file system match Spark's writer output."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from billfold.domain import GCP
from billfold.session import borrowed_settings
from billfold.sources import layout
from billfold.sources.folders import Folder
from billfold.sources.landing import LandingFolder, _write_shards
from tests.building import RUN_TIME, make_df, values
from tests.stopping import SimulatedCrash, stopping_at


def create_export_lines_df(spark, accounts, payloads):
    rows = (
        {"payload": payload, "file_day": "20240501", "source_system": account}
        for account in accounts
        for payload in payloads
    )
    return make_df(spark, "payload string, file_day string, source_system string", rows)


def read_shards(root):
    return {
        path.relative_to(root): path.read_bytes().splitlines()
        for path in Path(root).rglob("part-*")
    }


@pytest.mark.parametrize("lines_per_file", [0, 4])
def test_direct_write_matches_spark_partitions_and_shard_sizes_for_edge_cases(
    spark, tmp_path, monkeypatch, lines_per_file
):
    accounts = (
        None,
        "",
        layout.DEFAULT_PARTITION_NAME,
        "a",
        "A",
        "a/b é+%41*=",
        "..",
        "請求" * 60,
    )
    lines_df = create_export_lines_df(
        spark,
        accounts,
        ["{}", "{}", None, "", *(f'{{"é":{number}}}' for number in range(5))],
    )

    def export_and_summarize(dir_name):
        LandingFolder(spark, str(tmp_path / dir_name)).put_export(
            lines_df, RUN_TIME, lines_per_file
        )
        shards = read_shards(tmp_path / dir_name / GCP).items()
        sizes = Counter((path.parent, len(shard)) for path, shard in shards)
        return sizes, Counter(
            (path.parent, line) for path, shard in shards for line in shard
        )

    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    with stopping_at(DataFrameWriter, "text"), borrowed_settings(
        spark, small_batch_conf
    ):
        sizes, contents = export_and_summarize("by tasks")
    assert contents.total() == lines_df.count()
    monkeypatch.setattr(layout, "file_system_type", lambda _: "hdfs")
    assert (sizes, contents) == export_and_summarize("by spark")


def test_write_shards_is_idempotent_regardless_of_row_order(spark, tmp_path):
    def write_and_read(payloads):
        _write_shards(
            create_export_lines_df(spark, "ab", payloads).coalesce(1),
            str(tmp_path),
            "static",
            2,
            direct=True,
        )
        return read_shards(tmp_path)

    initial_shards = write_and_read("12345")
    assert len(initial_shards) == 6 and write_and_read("53142") == initial_shards


def test_staged_files_from_failed_export_are_not_delivered(spark, landing):
    with pytest.raises(SimulatedCrash), stopping_at(Folder, "mark"):
        landing.put_export(create_export_lines_df(spark, "ab", "12"), RUN_TIME, 1)
    landing.put_export(create_export_lines_df(spark, "a", "12"), RUN_TIME, 2)
    assert values(landing.read(GCP), "source_system", "payload") == [
        ("a", "1"),
        ("a", "2"),
    ]


def test_empty_export_writes_no_rows(spark, landing):
    landing.put_export(create_export_lines_df(spark, [], []), RUN_TIME, 2)
    assert landing.read(GCP).isEmpty()
