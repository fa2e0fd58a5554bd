"""Tests for shuffle file cleanup on the executors' local disks."""

import time
from pathlib import Path

from tests.made_up import cleaned, make_sample_lines
from tillroll.jobs import publish
from tillroll.plans.staging import SHUFFLE_CLEANUP_SETTING, stage


def test_publishing_cleans_up_shuffle_files(spark, cluster_like, output):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file for path in local_dirs for file in Path(path).glob("*/shuffle_*.data")
        }

    analysis = publish.Analysis(stage(cleaned(spark, make_sample_lines())))
    existing_files = list_shuffle_files()
    publish.run_stages(analysis, output, ["features"])
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
