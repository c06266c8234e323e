import os
import tempfile

import pytest

from signinwin.__main__ import  main


def test_cli_writes_a_job_result(spark, tiny_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "clocks")
    main(["stream_clocks", tiny_dir, out])
    assert spark.read.parquet(out).count() >= 1
