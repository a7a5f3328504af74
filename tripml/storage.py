"""Where jobs put intermediate and output tables.

Jobs that materialize a table (to cut lineage, to share one feature table
between many fits, or to hold streaming state) write under the session's
``spark.checkpoint.dir``, which on a cluster names a shared, durable folder.
On a cluster the library never falls back to a machine-local folder: the
caller must set the checkpoint folder. Only a ``local[...]`` session, where the
one machine is the whole cluster, gets a fresh temporary folder when none is set.
"""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if none is set."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path and spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="tripml-checkpoints-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(SparkContext.setCheckpointDir) before running jobs that materialize tables"
        )
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder for one run of a job."""
    return os.path.join(checkpoint_dir(spark), "tripml", name, uuid.uuid4().hex)
