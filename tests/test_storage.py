from types import SimpleNamespace

import pytest

from casewise.session import default_settings
from casewise.storage import Folder, materialize, get_shared_folder


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))

    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_publish_does_not_overwrite_existing_folder(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_all(old=spark.range(1), new=spark.range(2))

    with pytest.raises(FileExistsError):
        (folder / "new").publish_as(folder / "old")
    assert (folder / "old").read().count() == 1


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"

    with default_settings(spark, {configured_key: "99", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("3", "7")

    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "3",
        None,
    )
