import os

import pytest

from eventlens.plans import profiles
from tests.folder_kv import FolderClient, read_all


def test_name_hash(spark, sf001, workdir):
    root = os.path.join(workdir, "kv")
    profiles.write_profile_names(spark, sf001, lambda: FolderClient(root), "names")
    stored = read_all(root, "hash", "names")
    want = {r.field: r.value for r in profiles.profile_name_hash(spark, sf001).collect()}
    assert stored == want and len(stored) > 0


def test_topic_connector_check(spark):
    from eventlens.sinks.topic import kafka_available
    assert kafka_available(spark) in (True, False)
