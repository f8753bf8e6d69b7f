"""Where jobs keep their intermediate tables."""

from types import SimpleNamespace

import pytest

from shipshape.sources.tables import shared_root


def session(master: str, registered: list[str], **settings: str) -> SimpleNamespace:
    """What the folder depends on, without a cluster."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: registered[-1] if registered else None, setCheckpointDir=registered.append)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default=None: settings.get(name.replace(".", "_"), default)))


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(session("spark://host:7077", [], spark_sql_warehouse_dir="/tables"))
    assert shared_root(session("spark://host:7077", [], spark_checkpoint_dir="/shared/")) == "/shared"


def test_a_local_session_works_below_its_warehouse():
    registered = []
    assert shared_root(session("local[8]", registered, spark_sql_warehouse_dir="/tables/")) == "/tables/shipshape-work" == registered[0]
