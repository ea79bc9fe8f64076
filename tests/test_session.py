from types import SimpleNamespace

import pytest

from hydrospark.session import ensure_checkpoint_dir, shared_dir


def _session(master: str, folder: str | None = None) -> SimpleNamespace:
    """Only what the folder helpers read of a session."""
    made = {}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: made.get("dir"),
                              setCheckpointDir=lambda path: made.update(dir=path))
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: folder or default))


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://host", "local-cluster[2,1,1024]"])
@pytest.mark.parametrize("use", [shared_dir, ensure_checkpoint_dir])
def test_cluster_without_a_shared_folder_is_refused(master, use):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        use(_session(master))


def test_named_folder_is_used_and_local_sessions_get_one():
    assert shared_dir(_session("yarn", "hdfs:///work/"), "x").startswith("hdfs:///work/hydrospark/x/")
    assert "hydrospark-" in shared_dir(_session("local[2]"))
