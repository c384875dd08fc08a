"""Where jobs keep their files."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from noticeflow.session import work_root


def test_a_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_root(session)
