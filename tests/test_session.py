from types import SimpleNamespace

import pytest

from broadsheet import session


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY)
    assert checkpoint_dir in session.new_temp_path(spark, "x")
    assert all(
        checkpoint_dir in path
        for path in session.materialize_to_parquet(spark.range(3)).inputFiles()
    )


def test_cluster_without_shared_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_settings_are_restored_after_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.parquet.outputTimestampType": "INT96",
    }
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), session.temporary_settings(spark, settings):
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
