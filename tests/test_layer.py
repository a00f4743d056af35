from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from tests.awkward_shop import LABELS
from tests.support import at, collect_sorted_rows, settings
from tillhouse.errors import ConcurrentCommitError, TillhouseError, UnknownTableError
from tillhouse.operators.frames import create_literal_frame
from tillhouse.scratch import materialize, scratch_scope, get_shared_root
from tillhouse.sources.export import ExportFolder

PARITY_EXPR = "IF(id % 2 = 0, 'even: 0/2', 'odd')"


def ids(df):
    return [row[0] for row in collect_sorted_rows(df, "id")]


def test_tables_and_progress_commit_atomically(spark, layer):
    txn = layer.transaction()
    txn.append("a", spark.range(1))
    txn.append("b", spark.range(2))
    txn.progress["load"] = {"step": 1}
    with pytest.raises(UnknownTableError):
        layer.read("a")
    txn.commit()
    assert (ids(layer.read("a")), ids(layer.read("b"))) == ([0], [0, 1])
    assert layer.snapshot().progress == {"load": {"step": 1}}


def test_failed_transaction_rolls_back(spark, layer):
    layer.publish("a", spark.range(1))
    with pytest.raises(
        TillhouseError, match="cannot append"
    ), layer.transaction() as txn:
        txn.replace("a", spark.range(5))
        txn.append("a", spark.range(1).toDF("other"))
    assert ids(layer.read("a")) == [0]
    assert layer.unused_folders() == []


def test_replace_preserves_snapshot_for_existing_readers(spark, layer):
    original_df = layer.publish("a", spark.range(1))
    original_paths = layer.locations(layer.files("a"))
    assert ids(layer.publish("a", original_df.selectExpr("id + 7 AS id"))) == [7]
    assert ids(original_df) == [0]
    assert layer.unused_folders() == original_paths


def test_replace_overwrites_only_specified_partitions(spark, layer):
    with layer.transaction() as txn:
        txn.append("a", spark.range(4), expr(PARITY_EXPR))
        odd_partition = txn.tables["a"].partitions["odd"]
        txn.replace("a", spark.range(10, 11), expr(PARITY_EXPR), ["even: 0/2"])
    assert ids(layer.read("a")) == [1, 3, 10]
    assert layer.files("a").partitions["odd"] == odd_partition
    assert len(layer.unused_folders()) == 1


@pytest.mark.parametrize("partitioned", [False, True])
def test_compaction_preserves_rows(spark, layer, partitioned):
    with layer.transaction() as txn:
        for start in (0, 2):
            txn.append(
                "a",
                spark.range(start, start + 2),
                expr(PARITY_EXPR) if partitioned else None,
            )
    layer.compact("a")
    assert ids(layer.read("a")) == [0, 1, 2, 3]
    assert len(layer.files("a").folders) == 1 + partitioned


def test_stale_transaction_raises_concurrent_commit_error(spark, layer):
    stale_txn = layer.transaction()
    stale_txn.append("a", spark.range(5))
    layer.publish("a", spark.range(1))
    with pytest.raises(ConcurrentCommitError):
        stale_txn.commit()
    assert ids(layer.read("a")) == [0]


def test_snapshot_returns_latest_version(layer):
    for version in range(18):
        assert layer.snapshot().version == version
        layer.transaction().commit()


def test_csv_export_round_trips(spark, tmp_path):
    texts = [
        None,
        *LABELS,
        '""',
        "\r",
        "\n",
        "null",
        "\\N",
        '\\"',
        "\t x \t",
        "\ufeffa",
        "a\0b",
    ]
    timestamp = at("2024-03-10 02:30:00.000001")
    df = create_literal_frame(
        spark, [(text, timestamp) for text in texts], "t string, at timestamp_ntz"
    )
    export = ExportFolder(spark, str(tmp_path))
    assert collect_sorted_rows(export.publish("texts", df)) == collect_sorted_rows(df)
    assert {path.read_bytes()[:5] for path in tmp_path.glob("texts/*.csv")} == {
        b"t,at\n"
    }


def test_external_reader_sees_one_complete_export_after_reruns_and_failures(
    spark, tmp_path, monkeypatch
):
    def read_exported_lines():
        return sorted(
            line
            for path in tmp_path.glob("numbers/**/*.csv")
            for line in path.read_text().split()[1:]
        )

    export = ExportFolder(spark, str(tmp_path))
    export.publish("numbers", spark.range(5))
    export.publish("numbers", spark.range(2))
    assert read_exported_lines() == ["0", "1"]
    with pytest.raises(Exception, match="halfway"):
        export.publish(
            "numbers",
            spark.range(9).selectExpr("IF(id < 7, id, raise_error('halfway')) AS id"),
        )
    move = export.folder.move
    monkeypatch.setattr(
        export.folder,
        "move",
        lambda src, dst: not src.startswith("_draft") and move(src, dst),
    )
    with pytest.raises(TillhouseError, match="cannot replace"):
        export.publish("numbers", spark.range(9))
    assert read_exported_lines() == ["0", "1"]


def test_export_refuses_to_overwrite_non_export_directory(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    with pytest.raises(TillhouseError, match="not an export"):
        ExportFolder(spark, str(tmp_path)).publish("numbers", spark.range(1))


def test_materialize_uses_checkpoint_dir_and_cleans_up_on_scope_exit(spark, tmp_path):
    (tmp_path / "not ours").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), scratch_scope(
            spark
        ):
            assert str(tmp_path) in materialize(spark.range(1)).inputFiles()[0]
    assert [path.name for path in Path(tmp_path).iterdir()] == ["not ours"]


def test_local_session_falls_back_to_local_dir_without_modifying_conf(tmp_path):
    conf = {"spark.local.dir": str(tmp_path)}
    context = SimpleNamespace(master="local", getCheckpointDir=lambda: None)
    assert get_shared_root(SimpleNamespace(conf=conf, sparkContext=context)).startswith(
        f"file:{tmp_path}/"
    )
    assert list(conf) == ["spark.local.dir"]


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TillhouseError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
