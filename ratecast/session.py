"""Session settings and the shared work folder.

Jobs that persist tables, models or stream progress write under the folder
the cluster names in ``spark.checkpoint.dir``.  That folder must be shared by
all executors (HDFS, S3, a network mount); it is read from the session.  Only
a local-mode session without the setting gets a fresh temporary folder, so a
laptop or a test run works without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job over the rating tables wants; none of them changes results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A per-key side (means, records) is broadcast only when its measured
    # size at run time is below this bound; larger sides stay shuffled joins.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ratecast",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext).  A local-mode session without one uses a fixed folder in
    the system's temporary directory, so that saved models and stream
    progress survive a restart on the same machine; a cluster session
    without one is an error, because a folder on one machine is not visible
    to the executors.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc._jsc.sc().getCheckpointDir().get()
    if sc.master.startswith("local"):
        local = os.path.join(tempfile.gettempdir(), "ratecast-checkpoints")
        sc.setCheckpointDir(local)
        return sc._jsc.sc().getCheckpointDir().get()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_root(spark: SparkSession) -> str:
    """Parent folder for the tables, models and stream state ratecast keeps."""
    base = checkpoint_dir(spark)
    # The checkpoint dir of a SparkContext is a unique child folder; keep our
    # tables beside it so that they outlive the application.
    parent = base.rsplit("/", 1)[0] if "/" in base.rstrip("/") else base
    return parent.rstrip("/") + "/ratecast"


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused output folder for one run of a job."""
    return f"{work_root(spark)}/{kind}/run-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, kind: str, key: str) -> str:
    """A folder named by content, reused by later runs (models, stream state)."""
    return f"{work_root(spark)}/{kind}/{key}"


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether a file or folder exists, on any Hadoop filesystem."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(conf).exists(path)


def input_signature(spark: SparkSession, uri: str) -> str:
    """A short hash of the names, sizes and modification times of the files under a path.

    Cheap (file-system metadata only); it changes whenever the input does,
    so tables derived from an input can be stored under it and reused.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(conf)
    entries = []
    it = fs.listFiles(path, True)
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small text file (a manifest) on any Hadoop filesystem."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(uri)
    stream = path.getFileSystem(conf).create(path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, uri: str) -> str:
    """Read a small text file written by :func:`write_text`."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(uri)
    stream = path.getFileSystem(conf).open(path)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
