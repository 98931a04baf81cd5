"""Exact deduplication by Grace hashing.

Every task reads its rows into an open-addressing table of distinct texts,
compared by complete content.  Once the table holds ``table_bytes`` of text,
rows with other texts are dealt by hash to spill files, and each file is read
back into a table of its own, splitting again with a fresh hash as often as
it takes.  Spill files are private to the task and gone when it ends, so a
lost executor only means that its tasks run again.

Tasks first collapse the copies within each input partition; only one row per
distinct text and partition is then shuffled, so a text that fills a third of
the corpus reaches a reducer as a few rows, not as all of its copies.

A NULL text counts as empty.  Of equal texts the row with the greatest id
stays (NULL ids lose; among rows with the same id exactly one stays).  An
empty table gives an empty result.
"""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.session import freeing_memory, materialize
from orderlake.sources.lake import read_table

TABLE_BYTES = 64 << 20
SPILL_FILES = 16
# Room for the numbers of texts first seen in one task.
_NUMBERS_PER_TASK = 1 << 36


class ContentTable:
    """Open-addressing hash table of distinct byte strings, limited by their size."""

    def __init__(self, max_bytes: int):
        self.max_bytes = max_bytes
        self.used_bytes = 0
        self.contents: list[bytes] = []
        self._hashes: list[int] = []
        self._slots = [-1] * 1024

    def number(self, content: bytes, digest: int) -> int:
        """The number of ``content``, added if there is room; -1 if there is none."""
        mask = len(self._slots) - 1
        slot = digest & mask
        while (entry := self._slots[slot]) >= 0:
            if self._hashes[entry] == digest and self.contents[entry] == content:
                return entry
            slot = (slot + 1) & mask
        if self.contents and self.used_bytes + len(content) > self.max_bytes:
            return -1
        entry = self._slots[slot] = len(self.contents)
        self.contents.append(content)
        self._hashes.append(digest)
        self.used_bytes += len(content)
        if 2 * len(self.contents) > len(self._slots):
            self._grow()
        return entry

    def _grow(self) -> None:
        self._slots = [-1] * (4 * len(self._slots))
        mask = len(self._slots) - 1
        for entry, digest in enumerate(self._hashes):
            slot = digest & mask
            while self._slots[slot] >= 0:
                slot = (slot + 1) & mask
            self._slots[slot] = entry


class SpillFiles:
    """Arrow files of one recursion level, one for each hash bucket."""

    def __init__(self, schema: pa.Schema):
        self.folder = tempfile.mkdtemp(prefix="copies-")
        self.schema = schema
        self._open: dict[int, pa.ipc.RecordBatchStreamWriter] = {}

    def add(self, bucket: int, rows: pa.RecordBatch) -> None:
        if bucket not in self._open:
            self._open[bucket] = pa.ipc.new_stream(f"{self.folder}/{bucket}", self.schema)
        self._open[bucket].write_batch(rows)

    def read(self) -> Iterator[Iterator[pa.RecordBatch]]:
        for writer in self._open.values():
            writer.close()
        for bucket in self._open:
            with pa.OSFile(f"{self.folder}/{bucket}") as source:
                yield iter(pa.ipc.open_stream(source))

    def remove(self) -> None:
        shutil.rmtree(self.folder, ignore_errors=True)


def grace_groups(
    batches: Iterator[pa.RecordBatch], table_bytes: int, level: int = 0
) -> Iterator[tuple[pa.Table, np.ndarray, list[bytes]]]:
    """Number equal texts: (rows without text, text number of each row, the texts).

    ``batches`` have a column ``text``; the rows of one text always come out
    together, whatever fits into memory.
    """
    table, spill = ContentTable(table_bytes), None
    held: list[pa.RecordBatch] = []
    numbers: list[np.ndarray] = []
    try:
        for batch in batches:
            contents = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            digests = [xxhash.xxh3_64_intdigest(t, seed=level) for t in contents]
            found = np.array([table.number(t, h) for t, h in zip(contents, digests)], dtype=np.int64)
            if (found < 0).any():
                spill = spill or SpillFiles(batch.schema)
                buckets = np.array([-1 if n >= 0 else (h >> 32) % SPILL_FILES for n, h in zip(found, digests)])
                for bucket in set(buckets[found < 0].tolist()):
                    spill.add(bucket, batch.take(pa.array(np.flatnonzero(buckets == bucket))))
            kept = np.flatnonzero(found >= 0)
            rest = batch.append_column("text_missing", batch.column("text").is_null()).drop_columns(["text"])
            held.append(rest if len(kept) == len(found) else rest.take(pa.array(kept)))
            numbers.append(found[kept])
        if held:
            yield pa.Table.from_batches(held), np.concatenate(numbers), table.contents
        if spill:
            del table, held, numbers
            for part in spill.read():
                yield from grace_groups(part, table_bytes, level + 1)
    finally:
        if spill:
            spill.remove()


def _first_rows(rows: pa.Table, numbers: np.ndarray) -> np.ndarray:
    """For each text the position of its row with the greatest (id, number of the text's first task)."""
    ids = rows.column("id")
    known = ids.is_valid().to_numpy(zero_copy_only=False)
    values = ids.fill_null(0).to_numpy()
    order = np.lexsort((-np.arange(len(numbers)), rows.column("part").to_numpy(), values, known, numbers))
    last = np.append(numbers[order][1:] != numbers[order][:-1], True)
    return order[last]


def _texts(rows: pa.Table, winners: np.ndarray, numbers: np.ndarray, contents: list[bytes]) -> list[bytes | None]:
    missing = rows.column("text_missing").to_numpy(zero_copy_only=False)
    return [None if missing[w] else contents[numbers[w]] for w in winners.tolist()]


def _collapse(table_bytes: int, keep_all: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of a task with equal texts joined: one leads and carries the text and the count.

    ``keep_all`` returns the others too, without text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        first = (task.partitionId() if task else 0) * _NUMBERS_PER_TASK
        for rows, numbers, contents in grace_groups(batches, table_bytes):
            winners = _first_rows(rows, numbers)
            counts = np.bincount(numbers, weights=rows.column("copies").to_numpy()).astype(np.int64)
            texts = np.empty(len(numbers), dtype=object)
            texts[winners] = _texts(rows, winners, numbers, contents)
            leads = np.zeros(len(numbers), dtype=bool)
            leads[winners] = True
            out = pa.table(
                {
                    "row": rows.column("row"),
                    "id": rows.column("id"),
                    "part": pa.array(first + numbers),
                    "copies": pa.array(counts[numbers]),
                    "leads": pa.array(leads),
                    "text": pa.array(texts.tolist(), pa.binary()).cast(pa.string()),
                }
            )
            first += len(contents)
            yield from (out if keep_all else out.filter(out.column("leads"))).to_batches(max_chunksize=10_000)

    return run


def _settle(table_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each partial group (``part``) of a text: who stays, and how many rows share the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, numbers, _ in grace_groups(batches, table_bytes):
            winner = _first_rows(rows, numbers)[numbers]
            counts = np.bincount(numbers, weights=rows.column("copies").to_numpy()).astype(np.int64)
            yield from pa.table(
                {
                    "part": rows.column("part"),
                    "keep_id": rows.column("id").take(pa.array(winner)),
                    "keep_part": rows.column("part").take(pa.array(winner)),
                    "group_size": pa.array(counts[numbers]),
                }
            ).to_batches(max_chunksize=100_000)

    return run


def _prepared(df: DataFrame, text_col: str, id_col: str) -> tuple[DataFrame, T.StructType]:
    """``df`` as (row, id, part, copies, text): no column of it can clash with ours."""
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in df.columns if c != text_col])
    rows = df.select(
        others.alias("row"), F.col(id_col).cast("long").alias("id"), F.lit(0).cast("long").alias("part"),
        F.lit(1).cast("long").alias("copies"), F.col(text_col).cast("string").alias("text"),
    )
    schema = T.StructType(
        [
            rows.schema["row"],
            T.StructField("id", T.LongType()),
            T.StructField("part", T.LongType()),
            T.StructField("copies", T.LongType()),
            T.StructField("leads", T.BooleanType()),
            T.StructField("text", T.StringType()),
        ]
    )
    return rows, schema


def label_copies(
    df: DataFrame, text_col: str = "text", id_col: str = "doc_id", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Every row without its text, with ``keep_id``, ``group_size`` and ``kept``.

    Columns of ``df`` that already have one of these names are replaced.
    """
    rows, schema = _prepared(df, text_col, id_col)
    local = materialize(rows.mapInArrow(freeing_memory(_collapse(table_bytes, keep_all=True)), schema))
    leaders = local.filter("leads").select("id", "part", "copies", "text")
    settled = leaders.repartition(F.xxhash64(F.coalesce("text", F.lit("")))).mapInArrow(
        freeing_memory(_settle(table_bytes)), "part long, keep_id long, keep_part long, group_size long"
    )
    return local.join(settled, "part").select(
        *[F.col(f"row.`{c}`").alias(c) for c in df.columns if c not in (text_col, "keep_id", "group_size", "kept")],
        "keep_id", "group_size", (F.col("leads") & (F.col("part") == F.col("keep_part"))).alias("kept"),
    )


def drop_copies(
    df: DataFrame, text_col: str = "text", id_col: str = "doc_id", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """The rows that stay, with all their columns: one for each distinct text."""
    rows, schema = _prepared(df, text_col, id_col)
    collapse = freeing_memory(_collapse(table_bytes, keep_all=False))
    local = rows.mapInArrow(collapse, schema).drop("leads")
    merged = local.repartition(F.xxhash64(F.coalesce("text", F.lit("")))).mapInArrow(collapse, schema)
    return merged.select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in df.columns])


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of each set of identical documents stays, for every document.

    Returns doc_id, keep_id, group_size, kept and the SHA-256 of the text.
    """
    documents = read_table(spark, f"{data_dir}/documents.parquet").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    )
    return label_copies(documents).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
