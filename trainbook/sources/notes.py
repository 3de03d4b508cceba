"""Note sources: the current state of each captured file and the dated notes.

`journal_files` holds every capture of every note file; the journal works on
the latest capture of each path. Dated folders hold one note per day whose
file name starts with that date.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainbook.functions.dates import DATED_NAME, name_date

# Folders whose notes are dated by their file name.
DATED_FOLDERS = ["Days", "Workouts", "Health"]

PATH = ["subject_id", "folder", "file"]


def current_notes(journal_files: DataFrame) -> DataFrame:
    """Latest capture of every path (subject_id, folder, file).

    One aggregation keyed by the path; `max_by` is combined map-side, so a
    path captured many times (or one subject with a huge vault) is reduced
    in each task before the shuffle.
    """
    latest = F.max_by(F.struct("text", "modified_at"), "modified_at")
    return (
        journal_files.groupBy(*PATH)
        .agg(latest.alias("c"))
        .select(*PATH, F.col("c.text").alias("text"), F.col("c.modified_at").alias("modified_at"))
    )


def all_dated_notes(journal_files: DataFrame) -> DataFrame:
    """`dated_notes` of all folders, for jobs that use every folder.

    Captures are narrowed to dated notes first. The folder is then taken from
    the aggregated value, so that a later filter on it leaves the aggregation
    as it is and Spark runs it once for all folders.
    """
    latest = F.max_by(F.struct("folder", "text"), "modified_at")
    found = _dated_candidates(journal_files).groupBy(*PATH).agg(latest.alias("c"))
    return (found.select("subject_id", "c.folder", "file", name_date(F.col("file")).alias("date"), "c.text")
            .where(F.col("date").isNotNull() & F.col("text").isNotNull()))


def _dated_candidates(notes: DataFrame) -> DataFrame:
    return notes.where(
        F.col("folder").isin(DATED_FOLDERS)
        & F.col("file").endswith(".md")
        & F.col("file").rlike(DATED_NAME)
    )


def _usable_dated(notes: DataFrame) -> DataFrame:
    return (
        _dated_candidates(notes)
        .withColumn("date", name_date(F.col("file")))
        .where(F.col("date").isNotNull() & F.col("text").isNotNull())
    )


def dated_notes(notes: DataFrame) -> DataFrame:
    """Current notes of the dated folders with a real date at the start of the name."""
    return _usable_dated(notes).select("subject_id", "folder", "file", "date", "text")


def note_capture_lag(notes: DataFrame) -> DataFrame:
    """Dated notes per folder and number of days between a note's date and its capture.

    The capture time travels with the current note, so no join is needed.
    """
    lag = _usable_dated(notes).select(
        "folder", "subject_id", F.date_diff(F.to_date("modified_at"), F.col("date")).cast("int").alias("lag_days"))
    return lag.groupBy("folder", "lag_days").agg(F.count(F.lit(1)).alias("notes"),
                                                   F.countDistinct("subject_id").alias("subjects"))


def note_date_errors(notes: DataFrame) -> DataFrame:
    """Dated-folder notes that cannot be used: impossible date, else NULL text."""
    reason = (
        F.when(name_date(F.col("file")).isNull(), F.lit("bad_date"))
        .when(F.col("text").isNull(), F.lit("no_text"))
    )
    return (
        _dated_candidates(notes)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("subject_id", "folder", "file", "reason")
    )


def _address(root: str) -> str:
    """`root` in the form in which Arrow finds a file system."""
    return re.sub(r"^file:/+", "/", root.rstrip("/"))


def scan_notes(spark: SparkSession, root: str, folders=tuple(DATED_FOLDERS),
               root_files=("Plan.md", "Goals.md")) -> DataFrame:
    """Read `<root>/<subject_id>/<folder>/*.md` and `<root>/<subject_id>/<root file>`.

    Executors list people's folders and read the files, on any file system
    that Arrow knows; only the names of people's folders pass through the
    driver. Only names ending '.md' directly inside a chosen folder are read,
    and hidden ones (starting '.' or '_') are not. The subject, folder and
    file name come from the path. A missing folder gives no rows, an empty
    file an empty text, and a file that is not valid UTF-8 a NULL text.
    """
    base = _address(root)
    store, top = fs.FileSystem.from_uri(base)
    people = [(f.base_name,) for f in store.get_file_info(fs.FileSelector(top, allow_not_found=True)) if f.type == fs.FileType.Directory]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(base)
        for person in (p for batch in batches for p in batch["person"].to_pylist()):
            home = f"{top}/{person}"
            found = [("", f) for f in store.get_file_info([f"{home}/{name}" for name in root_files])]
            for folder in folders:
                if store.get_file_info(f"{home}/{folder}").type == fs.FileType.Directory:
                    found += [(folder, f) for f in store.get_file_info(fs.FileSelector(f"{home}/{folder}"))]
            found = [(folder, f.base_name) for folder, f in found if f.is_file and f.base_name.endswith(".md") and f.base_name[0] not in "._"]
            yield pa.RecordBatch.from_pydict({"person": [person] * len(found), "folder": [x for x, _ in found], "file": [x for _, x in found]}, names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(base)
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, len(b), 1000)):
            contents = []
            for row in batch.to_pylist():
                with store.open_input_stream("/".join(p for p in (top, row["person"], row["folder"], row["file"]) if p)) as file:
                    contents.append(file.read())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(contents, pa.binary())], [*names.names, "content"])

    names = pa.schema([("person", pa.string()), ("folder", pa.string()), ("file", pa.string())])
    files = spark.createDataFrame(people, "person string").mapInArrow(listed, "person string, folder string, file string")
    # One person may have most of the files, so they are dealt out anew.
    return (files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
            .mapInArrow(read, "person string, folder string, file string, content binary")
            .select(F.col("person").try_cast("bigint").alias("subject_id"), "folder", "file",
                    F.try_validate_utf8(F.col("content").cast("string")).alias("text")))


def write_note_files(notes: DataFrame, root: str, replace: bool = True) -> None:
    """Write each note (subject_id, folder, file, content) as `<root>/<subject_id>/<folder>/<file>`.

    Executors write the files, on any file system that Arrow knows, so `root`
    must be reachable from all of them. A file appears complete or not at all,
    and a retried task writes the same files. With `replace=False`, a file
    that exists and can be read as text stays as it is.
    """
    base = _address(root)

    def write(rows):
        store, top = fs.FileSystem.from_uri(base)
        for row in rows:
            parent = "/".join(p for p in (top, str(row["subject_id"]), row["folder"]) if p)
            target = f"{parent}/{row['file']}"
            if not replace and store.get_file_info(target).is_file:
                try:
                    store.open_input_stream(target).read().decode("utf-8")
                    continue
                except UnicodeDecodeError:
                    pass
            store.create_dir(parent, recursive=True)
            draft = f"{parent}/.{uuid.uuid4().hex}.draft"
            with store.open_output_stream(draft) as out:
                out.write(bytes(row["content"]))
            store.move(draft, target)

    notes.select("subject_id", "folder", "file", "content").foreachPartition(write)


def write_notes_table(notes: DataFrame, target: str) -> DataFrame:
    """Compact scanned notes into one Parquet table (many small files become a
    few large ones) and return it as read back from `target`."""
    notes.write.mode("errorifexists").parquet(target)
    return notes.sparkSession.read.parquet(target)
