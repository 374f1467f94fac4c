"""Jobs put their folders under the session's shared checkpoint folder."""

import os

from demandlab import session


def test_shared_dir_reads_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert session.shared_dir(spark) == configured
    work = session.new_work_dir(spark, "probe")
    assert work.startswith(os.path.join(configured, "demandlab", "probe-"))
    assert session.new_work_dir(spark, "probe") != work


def test_checkpoint_dir_is_registered(spark):
    folder = session.ensure_checkpoint_dir(spark)
    assert folder and spark.sparkContext.getCheckpointDir() == folder
    assert spark.range(3).checkpoint(eager=True).count() == 3
