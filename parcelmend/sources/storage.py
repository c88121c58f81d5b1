"""Tables that become visible all at once: a manifest, written last, names a version's files.

Spark writes part files into the table's folder; they count only once a manifest lists them. A
write that stops at any point therefore leaves the version before it as it was, and no step
needs a rename. A run's finished steps are such tables, so that a stopped run resumes from its
last finished step without repeating work or outputs.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROOT_SUBDIR = "parcelmend"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir, for this library's work."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach, "
            "or pass a working location explicitly")
    return f"{folder.rstrip('/')}/{ROOT_SUBDIR}"


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new folder's path below the shared root; the folder goes when the application ends."""
    location = f"{shared_root(spark)}/{label}/{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return location


def written(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """The rows written as Parquet to a fresh folder and read from there.

    Unlike a checkpoint, the table comes with its real size, so later joins are planned by it,
    and it has no partitioning that would keep a join from splitting a hot key.
    """
    location = f"{fresh_folder(df.sparkSession, 'steps')}/rows"
    df.write.parquet(location, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(location)


@dataclass(frozen=True)
class Version:
    number: int
    schema: StructType
    files: tuple[str, ...]


class VersionedTable:
    """Parquet files in one folder, and manifests below `_versions` that say which of them count.

    One writer at a time may add versions; readers need no lock. Files that no manifest lists are
    leftovers of stopped writes, which readers of the manifest never see.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._Path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.location).getFileSystem(spark._jsc.hadoopConfiguration())

    def _part_files(self) -> set[str]:
        folder = self._Path(self.location)
        if not self._fs.exists(folder):
            return set()
        root, found = str(self._fs.makeQualified(folder).toUri().getPath()), set()
        files = self._fs.listFiles(folder, True)
        while files.hasNext():
            name = str(files.next().getPath().toUri().getPath())[len(root) + 1:]
            if not any(part.startswith(("_", ".")) for part in name.split("/")):
                found.add(name)
        return found

    def version(self, below: int | None = None) -> Version | None:
        """The newest complete version, or the newest with a smaller number than `below`."""
        folder = self._Path(f"{self.location}/_versions")
        if not self._fs.exists(folder):
            return None
        names = sorted((str(f.getPath().getName()) for f in self._fs.listStatus(folder)),
                       key=lambda name: (-int(name.split("-")[0]), name))
        for name in names:
            if below is not None and int(name.split("-")[0]) >= below:
                continue
            stream = self._fs.open(self._Path(f"{self.location}/_versions/{name}"))
            try:
                text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            try:
                found = json.loads(text)
            except ValueError:  # its writer stopped halfway
                continue
            return Version(found["version"], StructType.fromJson(found["schema"]), tuple(found["files"]))
        return None

    def publish(self, df: DataFrame, number: int = 1, kept: Iterable[str] = (), partition_by: Iterable[str] = ()) -> None:
        """Write the rows as version `number`, together with files `kept` from an earlier one."""
        before = self._part_files()
        df.write.mode("append").partitionBy(*partition_by).parquet(self.location)
        manifest = {"version": number, "schema": df.schema.jsonValue(),
                    "files": sorted([*kept, *(self._part_files() - before)])}
        stream = self._fs.create(self._Path(f"{self.location}/_versions/{number:012d}-{uuid.uuid4().hex}.json"), False)
        stream.write(bytearray(json.dumps(manifest).encode()))
        stream.close()

    def read(self, version: Version | None = None, files: Iterable[str] | None = None) -> DataFrame:
        """The rows of a version, the newest by default, or of some of its files."""
        version = version or self.version()
        if version is None:
            raise FileNotFoundError(f"{self.location} has no complete version")
        paths = [f"{self.location}/{f}" for f in (version.files if files is None else files)]
        if not paths:
            return self.spark.createDataFrame([], version.schema)
        return self.spark.read.schema(version.schema).option("basePath", self.location).parquet(*paths)


def file_marks(spark: SparkSession, inputs: str | DataFrame) -> list[str]:
    """Each file of a folder or behind a table: its path, size and time of change in milliseconds."""
    Path, conf = spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()
    marks = []
    if isinstance(inputs, str):
        files = Path(inputs).getFileSystem(conf).listFiles(Path(inputs), True)
        while files.hasNext():
            f = files.next()
            marks.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    else:
        for file in inputs.inputFiles():
            path = Path(spark._jvm.java.net.URI(file))
            f = path.getFileSystem(conf).getFileStatus(path)
            marks.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")  # as in _metadata.file_path
    return marks


def input_mark(spark: SparkSession, inputs: str | Mapping[str, DataFrame], settings) -> str:
    """A short mark of some settings and input files; it changes when a file does.

    `inputs` is a folder or tables by name. Tables that aren't read from files have no mark.
    """
    seen = [repr(settings)]
    if isinstance(inputs, str):
        seen += file_marks(spark, inputs)
    else:
        for name, table in inputs.items():
            marks = file_marks(spark, table)
            if not marks:
                raise ValueError(f"{name} isn't read from files, so a run over it can't be resumed; leave out its working folder")
            seen += [f"{name} {mark}" for mark in marks]
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()[:12]


class Workspace:
    """Finished steps of one run under `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, root: str | None = None) -> "Workspace":
        """A new, empty location for one run under the shared root."""
        base = root or shared_root(spark)
        return cls(spark, f"{base.rstrip('/')}/runs/{label}-{uuid.uuid4().hex[:12]}")

    @classmethod
    def of_run(cls, spark: SparkSession, work_dir: str, inputs, settings, label: str | None = None) -> "Workspace":
        """The part of `work_dir` that belongs to a run of `settings` over `inputs`.

        The same run finds its finished steps there; one with another date, other rules or
        changed files gets a part of its own.
        """
        name = label or settings.run_stamp
        return cls(spark, f"{work_dir.rstrip('/')}/{name}-{input_mark(spark, inputs, settings)}")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))

    def exists(self, name: str) -> bool:
        return self.table(name).version() is not None

    def parts(self, name: str) -> list[str]:
        """The folders directly under `name`."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(folder)
                      if s.isDirectory() and not str(s.getPath().getName()).startswith(("_", ".")))

    def materialise(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return step `name`, computing and publishing it first unless it is complete."""
        table = self.table(name)
        version = table.version()
        if version is None:
            table.publish(build())
        return table.read(version)
