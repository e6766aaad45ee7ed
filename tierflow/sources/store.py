"""Stored tables that jobs update in place: keyed merges, batch appends and published snapshots.

All tables are Parquet folders on the cluster's shared file system.

* ``merge_into`` upserts rows by key into a table divided by month, if its keys have one, and by a hash
  bucket of the key.  A batch is added beside the stored rows, and readers take the latest row of each key,
  so a merge costs the batch, not the size of the table.  Merging the same batch twice gives the same table.
* ``StoredTables`` holds several tables that change together, and remembers which batches they hold,
  so that a replayed batch is never counted twice.
* ``publish`` replaces a small published table whole.  Each publication goes to a new folder and
  a one-line pointer file is switched to it by a rename, so readers see the old table or the new
  one, never a half-written one, and a failed run leaves the previous table in place.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import run_dir

BUCKET = "key_bucket"
MERGE = "merge_number"
POINTER = "_CURRENT"
MANIFEST = "_PARTS"
PART = "stored_part"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created earlier in the same call."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)


def stage(df: DataFrame, name: str, session: SparkSession | None = None) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh folder under the shared folder and read it back, in ``session`` if given, so a
    later write may replace the tables ``df`` was read from.  The caller removes the folder with ``unstage``."""
    spark = session or df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def unstage(spark: SparkSession, path: str) -> None:
    """Remove a folder made by ``stage``."""
    _remove_own(spark, path)


def key_bucket(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _manifest(spark: SparkSession, path: str) -> dict | None:
    text = _read_text(spark, f"{path.rstrip('/')}/{MANIFEST}")
    return None if text is None else json.loads(text)


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, file, jvm = _fs(spark, path)
    if not fs.exists(file):
        return None
    stream = fs.open(file)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _switch(spark: SparkSession, path: str, text: str) -> None:
    """Put ``text`` in place of the small file at ``path`` by one atomic rename."""
    fs, target, jvm = _fs(spark, path)
    new = jvm.org.apache.hadoop.fs.Path(f"{path.rsplit('/', 1)[0]}/.new-{uuid.uuid4().hex}")
    out = fs.create(new, True)
    out.write(bytearray(text.encode()))
    out.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(new, fs.makeQualified(target), options)


def merge_into(updates: DataFrame, path: str, keys: Sequence[str], buckets: int = 64,
               month_of: str | None = None, most_folders: int = 8) -> None:
    """Upsert ``updates`` into the table at ``path`` by ``keys``: a key already stored is replaced
    by its new row, new keys are added.  ``updates`` may be empty; rows with the same key must be copies,
    of which readers see one.

    The updates are computed once and written beside what is stored, under the number of their merge;
    ``read_merged`` takes the latest row of each key.  So a merge costs what it brings, whatever the size
    of the table.  One manifest says where all rows lie and is switched at the end: readers see the table
    before or after, and a run stopped at any point leaves it as it was.

    The table is divided by a hash bucket of the keys.  ``month_of`` names a date or time that never
    changes for a key: the table is then divided by its month first, into ``buckets`` parts a month.  A
    part in more than ``most_folders`` folders is rewritten with its latest rows alone.  A table keeps its
    division, so pass the same each time.
    """
    spark = updates.sparkSession
    part = key_bucket(keys, buckets)
    if month_of:
        part = F.concat_ws("-", F.coalesce(F.date_format(month_of, "yyyy-MM"), F.lit("none")), part)
    known = _manifest(spark, path) or {"parts": {}}
    merge = known.get("merges", 0) + 1
    updates = updates.withColumns({BUCKET: part, MERGE: F.lit(merge)})
    schema = updates.schema
    if "schema" in known:
        stored = T.StructType.fromJson(known["schema"])
        if stored[BUCKET].dataType != schema[BUCKET].dataType:
            raise ValueError(f"{path} is divided {'without' if month_of else 'with'} months")
        schema = stored if MERGE in stored.names else T.StructType([*stored, schema[MERGE]])
        updates = updates.select(*[F.col(f.name).cast(f.dataType) for f in schema])
    parts = _folders(known)
    for name, folder in _write_parts(updates, path).items():
        parts[name] = [*parts.get(name, []), folder]
    if scattered := [name for name, folders in parts.items() if len(folders) > most_folders]:
        latest = _latest(_read_folders(spark, path, schema, [f for name in scattered for f in parts[name]]), keys)
        parts.update({name: [folder] for name, folder in _write_parts(latest, path).items()})
    _switch(spark, f"{path.rstrip('/')}/{MANIFEST}",
            json.dumps({"schema": schema.jsonValue(), "keys": list(keys), "merges": merge, "parts": parts}))


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``merge_into``: one row a key, the latest."""
    known = _manifest(spark, path)
    folders = [f for folders in _folders(known).values() for f in folders]
    rows = _read_folders(spark, path, T.StructType.fromJson(known["schema"]), folders)
    return (_latest(rows, known["keys"]) if "keys" in known else rows).drop(BUCKET, MERGE)


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row of each key, from the last merge that brought it."""
    last_first = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(MERGE))  # no number: stored before merges had one
    return rows.withColumn("_rank", F.row_number().over(last_first)).filter("_rank = 1").drop("_rank")


def _write_parts(rows: DataFrame, path: str) -> dict[str, str]:
    """Write ``rows`` to a new folder, divided by their bucket, and return the folder of each part."""
    version = f"v-{uuid.uuid4().hex}"
    rows = rows.hint("rebalance", BUCKET)  # few files a part, large parts split
    rows.withColumn(PART, F.col(BUCKET)).write.partitionBy(PART).parquet(f"{path.rstrip('/')}/{version}")
    fs, folder, _ = _fs(rows.sparkSession, f"{path.rstrip('/')}/{version}")
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return {name: f"{version}/{name}" for name in names if name.startswith(f"{PART}=")}


def _folders(manifest: dict) -> dict[str, list[str]]:
    """The folders of each part, which tables stored before had one of."""
    return {name: [f] if isinstance(f, str) else f for name, f in manifest["parts"].items()}


def _read_folders(spark: SparkSession, path: str, schema: T.StructType, folders: Sequence[str]) -> DataFrame:
    paths = [f"{path.rstrip('/')}/{folder}" for folder in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


class StoredTables:
    """Several tables under one folder, each divided into parts, that change together.

    Changes write new folders and are visible through this object at once.  ``commit`` switches the one
    manifest that says where every part lies, and records the batch in it.  So readers see all tables
    before or after a batch, and a run stopped at any point leaves them as they were.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        known = _manifest(spark, path) or {"batches": [], "tables": {}}
        self.batches, self._tables = known["batches"], known["tables"]

    def has(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, schema: T.StructType | None = None, parts: Sequence | None = None) -> DataFrame:
        """The table ``name``, or only those of its parts; without rows and with ``schema`` if there is none yet."""
        table = self._tables.get(name, {"parts": {}})
        wanted = table["parts"] if parts is None else {str(p) for p in parts} & table["parts"].keys()
        folders = [f"{self.path}/{folder}" for part in sorted(wanted) for folder in table["parts"][part]]
        schema = T.StructType.fromJson(table["schema"]) if "schema" in table else schema
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, name: str, df: DataFrame, part: str | None = None, parts: Sequence | None = None) -> DataFrame:
        """Put ``df`` in place of ``parts`` of the table, or of all of it; ``part`` is the column that divides it."""
        new = self._write(name, df, part)
        kept = {} if parts is None else {p: f for p, f in self._parts(name).items() if p not in set(map(str, parts))}
        self._tables[name] = {"schema": df.schema.jsonValue(), "parts": {**kept, **new}}
        return self.read(name, parts=parts)

    def append(self, name: str, df: DataFrame, part: str | None = None, most_folders: int = 32,
               compact: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """Add ``df`` to the table, divided by the column ``part`` if given, and return it as stored.  Parts in too
        many folders become one each, and ``compact`` may then leave out rows that later ones have made useless."""
        new = self._write(name, df, part)
        parts = {p: self._parts(name).get(p, []) + new.get(p, []) for p in {*self._parts(name), *new}}
        self._tables[name] = {"schema": df.schema.jsonValue(), "parts": parts}
        if scattered := [p for p, folders in parts.items() if len(folders) > most_folders]:
            self.replace(name, compact(self.read(name, parts=scattered)), part, scattered)
        folders = [f"{self.path}/{folder}" for own in new.values() for folder in own]
        return self.spark.read.schema(df.schema).parquet(*folders) if folders else self.spark.createDataFrame([], df.schema)

    def commit(self, batch_id: int) -> None:
        self.batches = [*self.batches, batch_id]
        _switch(self.spark, f"{self.path}/{MANIFEST}", json.dumps({"batches": self.batches, "tables": self._tables}))

    def _parts(self, name: str) -> dict[str, list[str]]:
        return self._tables.get(name, {"parts": {}})["parts"]

    def _write(self, name: str, df: DataFrame, part: str | None) -> dict[str, list[str]]:
        version = f"{name}-{uuid.uuid4().hex}"
        df.withColumn(PART, F.col(part) if part else F.lit(0)).write.partitionBy(PART).parquet(f"{self.path}/{version}")
        fs, folder, _ = _fs(self.spark, f"{self.path}/{version}")
        names = [s.getPath().getName() for s in fs.listStatus(folder)]
        return {n.split("=", 1)[1]: [f"{version}/{n}"] for n in names if n.startswith(f"{PART}=")}


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace the text file at ``path`` whole; readers see the old text or the new one."""
    _switch(spark, path, text)


def publish(df: DataFrame, path: str) -> str:
    """Replace the published table at ``path`` with ``df``; returns the new version's folder."""
    spark = df.sparkSession
    version = f"{path.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    _switch(spark, f"{path.rstrip('/')}/{POINTER}", version.rsplit("/", 1)[-1])
    return version


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by ``publish``."""
    name = _read_text(spark, f"{path.rstrip('/')}/{POINTER}")
    if name is None:
        raise FileNotFoundError(f"nothing published at {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/{name}")
