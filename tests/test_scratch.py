from types import SimpleNamespace

import pytest

from tillwise import scratch
from tillwise.session import run_concurrently
from tillwise.sources import files


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = (
        files.resolve_path(spark, scratch.get_shared_dir(spark))[1].toUri().getPath()
    )
    assert all(
        shared_dir in path for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_materialized_context_deletes_files_on_exit(spark):
    with scratch.materialized(spark.range(3)) as materialized_df:
        path = materialized_df.inputFiles()[0]
        assert materialized_df.count() == 3
    assert not files.exists(spark, path)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "reports")
    actions = [lambda: spark.range(5).count(), lambda: context.getLocalProperty("team")]
    assert run_concurrently(spark, actions) == [5, "reports"]
