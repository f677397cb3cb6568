from pathlib import Path

import pytest

from tickerlake.llm.scratch import Scratch, stored
from tickerlake.session import get_checkpoint_dir


def test_failed_run_cleans_up_only_its_own_checkpoints(spark):
    stored_df = stored(spark.range(3))
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    original_files = set(checkpoint_dir.iterdir())
    original_batch_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with pytest.raises(Exception, match="stopped"), Scratch(spark) as scratch:
        intermediate_df = scratch.keep(stored_df)
        assert set(checkpoint_dir.iterdir()) > original_files
        scratch.keep(intermediate_df.filter("assert_true(id < 0, 'stopped') IS NULL"))
    assert (
        set(checkpoint_dir.iterdir()),
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch"),
    ) == (original_files, original_batch_bytes)
    assert stored_df.count() == 3
