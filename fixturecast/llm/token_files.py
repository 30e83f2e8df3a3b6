"""Token ids of a corpus in binary files that open at any document.

A file is a run of independent zstandard frames, each with its own checksum: one frame of
little-endian unsigned 32-bit ids for each document, then one frame that lists the documents'
ids, then a seek table in a skippable frame (for each frame its compressed and its plain size;
the number of frames and a magic number end the file). A reader fetches the table and then only
the frames it wants; any zstandard tool can still unpack the whole file.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.llm.arrow import slices
from fixturecast.llm.word_tokens import word_tokens

SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4")])
_FOOTER = struct.Struct("<IBI")  # frames, descriptor (0: no checksums in the table), SEEKABLE

NO_ID = np.iinfo(np.int64).min  # stands for a null document id inside a file


class TokenFileWriter:
    """Writes documents to an open binary file, in the order they are given."""

    def __init__(self, file, level: int = 3):
        self.file, self.entries, self.ids, self.n_tokens = file, [], [], 0
        self.packer = zstandard.ZstdCompressor(level=level, write_checksum=True, write_content_size=True)

    def _frame(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.file.write(packed)
        self.entries.append((len(packed), len(data)))

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        self._frame(np.ascontiguousarray(tokens, "<u4").tobytes())
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.n_tokens += len(tokens)

    def finish(self) -> None:
        self._frame(np.array(self.ids, "<i8").tobytes())
        table = np.array(self.entries, _ENTRY).tobytes() + _FOOTER.pack(len(self.entries), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class TokenFileReader:
    """Reads chosen documents of an open binary file; a damaged frame raises ZstdError."""

    def __init__(self, file):
        self.file, self.unpacker = file, zstandard.ZstdDecompressor()
        end = file.seek(0, 2)
        file.seek(end - _FOOTER.size)
        frames, descriptor, magic = _FOOTER.unpack(file.read(_FOOTER.size))
        if magic != SEEKABLE or descriptor:
            raise ValueError("not a token file")
        file.seek(end - _FOOTER.size - frames * _ENTRY.itemsize)
        self.entries = np.frombuffer(file.read(frames * _ENTRY.itemsize), _ENTRY)
        self.starts = np.r_[0, np.cumsum(self.entries["packed"], dtype=np.int64)]
        self.ids = np.frombuffer(self._frame(frames - 1), "<i8")
        #: Tokens of each document, known without unpacking it.
        self.n_tokens = self.entries["plain"][:-1].astype(np.int64) // 4

    def __len__(self) -> int:
        return len(self.ids)

    def _frame(self, n: int) -> bytes:
        self.file.seek(int(self.starts[n]))
        return self.unpacker.decompress(self.file.read(int(self.entries["packed"][n])))

    def tokens(self, n: int) -> np.ndarray:
        """The ids of the ``n``-th document of the file."""
        return np.frombuffer(self._frame(n), "<u4")


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def write_token_files(
    texts: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encodes all texts and writes them in ascending order of id, each with ``end_id`` after it.

    ``folder`` must be one that the driver and all executors share; the files go to a new folder
    inside it. Returns the stored list of files (file, path, start, n_documents, n_tokens), where
    ``start`` counts the tokens of all files before. A task that runs twice writes two files, of
    which the list names one. A null text counts as an empty one (``end_id`` alone); null ids come
    first, repeated ids lie side by side in a fixed order. No rows give no files.
    """
    spark = texts.sparkSession
    root = f"{folder.rstrip('/')}/tokens-{uuid.uuid4().hex}"
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tokens.zst"
        where, path = locate(f"{root}/{name}")
        where.create_dir(path.rpartition("/")[0], recursive=True)
        writer = None
        with where.open_output_stream(path, compression=None) as file:
            writer = TokenFileWriter(file)
            for rows in slices(batches):
                ids, sizes = word_tokens(rows.column(1), vocabulary)
                ends = np.cumsum(sizes)
                for doc_id, end, size in zip(rows.column(0).to_pylist(), ends, sizes):
                    writer.add(doc_id, np.append(ids[end - size : end], np.uint32(end_id)))
            writer.finish()
        if writer.ids:
            yield pa.RecordBatch.from_pydict(
                {"file": [part], "path": [f"{root}/{name}"], "n_documents": [len(writer.ids)], "n_tokens": [writer.n_tokens]},
                pa.schema([("file", pa.int64()), ("path", pa.string()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())]),
            )

    rows = texts.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    tie = F.xxhash64("text")  # also spreads an id that many rows share
    ordered = rows.repartitionByRange(F.col("id"), tie).sortWithinPartitions(F.col("id"), tie)
    ordered.mapInArrow(write, "file long, path string, n_documents long, n_tokens long").write.parquet(f"{root}/files")
    files = spark.read.parquet(f"{root}/files")
    # One row for each file: a running sum over them stays small.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Reads all documents of the listed files: (id, start, n_tokens, ids), where ``start`` counts
    the tokens of all documents before and ``ids`` are little-endian unsigned 32-bit numbers."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                where, path = locate(row["path"])
                with where.open_input_file(path) as file:
                    reader = TokenFileReader(file)
                    starts = row["start"] + np.cumsum(reader.n_tokens) - reader.n_tokens
                    for at in range(0, len(reader), 256):
                        some = range(at, min(at + 256, len(reader)))
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([None if reader.ids[n] == NO_ID else int(reader.ids[n]) for n in some], pa.int64()),
                                pa.array(starts[some.start : some.stop]),
                                pa.array(reader.n_tokens[some.start : some.stop]),
                                pa.array([reader.tokens(n).tobytes() for n in some], pa.binary()),
                            ],
                            ["id", "start", "n_tokens", "ids"],
                        )

    # A fixed number keeps adaptive execution from reading all files in one task.
    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "id long, start long, n_tokens long, ids binary").withColumnRenamed("id", id_column)


def open_token_files(files: DataFrame, doc_ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents named in ``doc_ids`` alone: all files' tables are read, but only the wanted
    frames are fetched and unpacked. Returns (id, ids), one row for each stored document."""

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                where, path = locate(name)
                with where.open_input_file(path) as file:
                    ids = TokenFileReader(file).ids
                yield pa.RecordBatch.from_pydict({"path": [name] * len(ids), "n": np.arange(len(ids)), "id": ids})

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for name, some in rows.groupby("path"):
                where, path = locate(name)
                with where.open_input_file(path) as file:
                    reader = TokenFileReader(file)
                    tokens = [reader.tokens(n).tobytes() for n in some["n"]]
                yield pa.RecordBatch.from_pydict({"id": some["id"].to_numpy(), "ids": pa.array(tokens, pa.binary())})

    places = files.select("path").mapInArrow(listed, "path string, n long, id long")
    wanted = doc_ids.select(F.col(id_column).cast("long").alias("id")).distinct()
    return (
        places.join(wanted, "id", "left_semi")
        .select("path", "n", "id")
        .sortWithinPartitions("path", "n")
        .mapInArrow(fetch, "id long, ids binary")
        .withColumnRenamed("id", id_column)
    )
