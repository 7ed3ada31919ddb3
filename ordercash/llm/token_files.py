"""Token ids in binary files that readers can open in the middle.

A file is a sequence of independent zstandard frames in the public seekable
format: one frame per document in ascending doc_id order, holding its ids as
little-endian uint32; then one frame with the doc_ids as little-endian int64
(the least int64 stands for null); then the seek table, a skippable frame
with each frame's compressed size, size and checksum (the low half of the
XXH64 of its content). Any zstandard tool can decompress a file as a whole.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from ordercash.llm.tokens import batches, encoder

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FOOTER_BYTES = 9
NULL_ID = np.iinfo(np.int64).min
INDEX = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class SeekableWriter:
    """Writes documents to an open binary stream, one frame each."""

    def __init__(self, stream, level: int = 1):
        self.stream = stream
        self.pack = zstandard.ZstdCompressor(level=level).compress
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []

    def _frame(self, content: bytes) -> None:
        packed = self.pack(content)
        self.stream.write(packed)
        self.entries.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._frame(ids.astype("<u4").tobytes())
        self.doc_ids.append(NULL_ID if doc_id is None else doc_id)

    def finish(self) -> None:
        self._frame(np.array(self.doc_ids, dtype="<i8").tobytes())
        table = np.array(self.entries, dtype=INDEX).tobytes()
        head = np.array([SKIPPABLE_MAGIC, len(table) + FOOTER_BYTES], dtype="<u4").tobytes()
        foot = len(self.entries).to_bytes(4, "little") + bytes([HAS_CHECKSUMS]) + SEEKABLE_MAGIC.to_bytes(4, "little")
        self.stream.write(head + table + foot)


class SeekableReader:
    """Reads single documents of a file written by ``SeekableWriter``."""

    def __init__(self, stream, size: int):
        self.stream = stream
        stream.seek(size - FOOTER_BYTES)
        foot = stream.read(FOOTER_BYTES)
        if int.from_bytes(foot[5:], "little") != SEEKABLE_MAGIC:
            raise ValueError("not a seekable zstandard file")
        frames = int.from_bytes(foot[:4], "little")
        stream.seek(size - FOOTER_BYTES - frames * INDEX.itemsize)
        self.table = np.frombuffer(stream.read(frames * INDEX.itemsize), dtype=INDEX)
        self.offsets = np.concatenate([[0], np.cumsum(self.table["packed"], dtype=np.int64)])
        self.unpack = zstandard.ZstdDecompressor().decompress
        self.doc_ids = np.frombuffer(self._frame(frames - 1), dtype="<i8")

    def _frame(self, number: int) -> bytes:
        _, size, checksum = self.table[number].tolist()
        self.stream.seek(int(self.offsets[number]))
        content = self.unpack(self.stream.read(int(self.table["packed"][number])), max_output_size=size) if size else b""
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return content

    def sizes(self) -> np.ndarray:
        """Ids per document, from the seek table alone."""
        return self.table["size"][:-1].astype(np.int64) // 4

    def ids(self, position: int) -> np.ndarray:
        return np.frombuffer(self._frame(position), dtype="<u4")


def open_filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI (local, s3, gs, hdfs) and the path within it."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Encode every text and write the ids under ``path``; returns one row per file.

    ``docs`` has doc_id and text; other columns are ignored. Each document's
    ids are followed by ``end_id``, so a null or empty text is that id alone;
    repeated rows are written each on its own and null doc_ids come first.
    Returns (file, start, documents, tokens), with start the number of ids in
    the files before it. No rows give no files.

    Documents are range-partitioned by doc_id, and each task writes one file
    under a name of its own attempt before moving it to its final place, so a
    task that is lost or repeated leaves one whole file.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = TaskContext.get()
        encode = encoder(tokenizer_path).encode
        end = np.array([end_id], dtype=np.uint32)
        frames = (f for f in frames if len(f))
        first = next(frames, None)
        if first is None:
            return
        fs, folder = open_filesystem(path)
        fs.create_dir(folder, recursive=True)
        name = f"part-{context.partitionId():06d}.zst"
        attempt = f"{folder}/.{name}.{context.taskAttemptId()}"
        documents = tokens = 0
        with fs.open_output_stream(attempt) as stream:
            writer = SeekableWriter(stream)
            frame = first
            while frame is not None:
                doc_ids, texts = frame["doc_id"].tolist(), frame["text"].tolist()
                for part in batches(texts):
                    for doc_id, ids in zip(doc_ids[part], encode(texts[part]), strict=True):
                        writer.add(None if pd.isna(doc_id) else int(doc_id), np.concatenate([ids, end]))
                        documents, tokens = documents + 1, tokens + len(ids) + 1
                frame = next(frames, None)
            writer.finish()
        fs.move(attempt, f"{folder}/{name}")
        yield pd.DataFrame({"file": [name], "documents": [documents], "tokens": [tokens]})

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                   .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    # One short row per file reaches the driver, which turns the counts into starting points.
    files = sorted(ordered.mapInPandas(write, "file string, documents long, tokens long").collect())
    start, rows = 0, []
    for row in files:
        rows.append((f"{path}/{row['file']}", start, row["documents"], row["tokens"]))
        start += row["tokens"]
    return docs.sparkSession.createDataFrame(rows, "file string, start long, documents long, tokens long")


def read_token_files(spark: SparkSession, files: DataFrame, doc_ids: Iterable[int] | None = None,
                     with_ids: bool = True) -> DataFrame:
    """One row per document of the files: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    ``files`` is what ``write_token_files`` returned. ``doc_ids`` limits the
    result to those documents; only their frames are decompressed. Damaged
    frames raise an error.
    """
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), dtype=np.int64)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file, first in zip(frame["file"], frame["start"], strict=True):
                fs, path = open_filesystem(file)
                with fs.open_input_file(path) as stream:
                    reader = SeekableReader(stream, stream.size())
                    sizes = reader.sizes()
                    starts = first + np.cumsum(sizes) - sizes
                    chosen = np.arange(len(sizes)) if wanted is None else np.flatnonzero(np.isin(reader.doc_ids, wanted))
                    for group in np.array_split(chosen, len(chosen) // 1000 + 1):
                        ids = [reader.ids(i) for i in group]
                        out = pd.DataFrame({
                            "doc_id": pd.array([None if d == NULL_ID else d for d in reader.doc_ids[group].tolist()],
                                               dtype="Int64"),
                            "start": starts[group], "n_tokens": sizes[group],
                            "ids_crc32": np.array([zlib.crc32(x.tobytes()) for x in ids], dtype=np.int64)})
                        yield out.assign(ids=[x.astype(np.int64) for x in ids]) if with_ids else out

    tasks = max(1, files.count())
    return files.select("file", "start").repartition(tasks, "file").mapInPandas(read, schema)
