"""Where jobs write their tables when the caller names only an input folder.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``
(every executor can read it, and it survives the loss of any one of them).
Only a local session without that setting gets a fresh private folder, which
is then recorded as the session's checkpoint folder.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"

# Private folders made for local sessions without the setting, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder, from ``spark.checkpoint.dir``.

    A checkpoint folder set on the context counts too. A local session
    without either gets a new folder of its own; a cluster session without
    one is an error, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    app = sc.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="pawnstorm-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/checkpoints")
    _LOCAL_ROOTS[app] = root
    return root


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a job's output under the shared root.

    The same job always writes to the same folder, so a rerun replaces its
    earlier output instead of adding a second copy.
    """
    return "/".join([shared_root(spark), "pawnstorm", *parts])


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside an input folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def input_key(path: str) -> str:
    """Short stable name for an input location, to keep state of different inputs apart."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def _local_form(name: str) -> str:
    """One spelling of a local file URI ('file:///x' and 'file:/x' are the same file)."""
    return re.sub(r"^file:/+", "file:/", name)


def input_fingerprint(spark: SparkSession, df: DataFrame) -> str:
    """Hash of the names, sizes and modification times of the files ``df`` reads.

    Each folder holding input files is listed once (a listing returns sizes and
    times in bulk), so the cost grows with the number of folders, not of files.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = sorted(_local_form(f) for f in df.inputFiles())
    wanted = set(files)
    entries = []
    for folder in sorted({f.rsplit("/", 1)[0] for f in files}):
        path = jvm.org.apache.hadoop.fs.Path(folder)
        for status in path.getFileSystem(conf).listStatus(path):
            name = _local_form(status.getPath().toString())
            if name in wanted:
                entries.append(f"{name}:{status.getLen()}:{status.getModificationTime()}")
    if len(entries) != len(files):
        # Names that a listing spells differently: fall back to one lookup per file.
        entries = []
        for name in files:
            path = jvm.org.apache.hadoop.fs.Path(name)
            status = path.getFileSystem(conf).getFileStatus(path)
            entries.append(f"{name}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]
