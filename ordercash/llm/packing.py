"""Pack the token ids of documents into sequences of one length with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ordercash.llm.partition import pack_windows
from ordercash.llm.tokens import batches, encoder

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")
IDS_SCHEMA = PIECE_SCHEMA + ", ids binary"


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = 4096, end_id: int = 2,
                   group: int = 512, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document with its place in a sequence.

    ``docs`` has doc_id and text; other columns are ignored. Each document's
    ids are followed by ``end_id``. Full windows of ``sequence_tokens`` ids
    are sequences of their own; what is left of ``group`` documents at a time
    is spread over sequences by Karmarkar-Karp differencing, which makes them
    nearly equal, and the number of sequences rises until none is too long.
    The group is a unit of work, not a cap: every document is packed.

    Works within the partitions of ``docs``, without a shuffle. A null or
    empty text is its end id alone; repeated rows are packed each on its
    own; no rows give no pieces. ``with_ids`` adds the ids themselves as
    little-endian uint32 bytes, ready for a writer.
    """

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_path).encode
        sequence = TaskContext.get().partitionId() << 33
        end = np.array([end_id], dtype="<u4")
        rows: list[tuple] = []
        rest: list[tuple] = []

        def close_rest() -> None:
            nonlocal sequence, rest
            if not rest:
                return
            window = pack_windows(np.array([piece[2] for piece in rest]), sequence_tokens)
            used = np.zeros(window.max() + 1, dtype=np.int64)
            for piece, w in zip(rest, window.tolist(), strict=True):
                rows.append((*piece[:5], sequence + w, int(used[w]), *piece[5:]))
                used[w] += piece[2]
            sequence += len(used)
            rest = []

        def frame() -> pd.DataFrame:
            nonlocal rows
            names = [c.split()[0] for c in (IDS_SCHEMA if with_ids else PIECE_SCHEMA).split(", ")]
            out, rows = pd.DataFrame(rows, columns=names), []
            return out.astype({"doc_id": "Int64"})

        for batch in frames:
            ids, texts = batch["doc_id"].tolist(), batch["text"].tolist()
            for part in batches(texts):
                for doc_id, tokens in zip(ids[part], encode(texts[part]), strict=True):
                    tokens = np.concatenate([tokens, end])
                    doc_id = None if pd.isna(doc_id) else int(doc_id)
                    for start in range(0, len(tokens), sequence_tokens):
                        piece = tokens[start:start + sequence_tokens].tobytes()
                        size = len(piece) // 4
                        row = (doc_id, start, size, zlib.crc32(piece), len(tokens))
                        own = (piece,) if with_ids else ()
                        if size == sequence_tokens:
                            rows.append((*row, sequence, 0, *own))
                            sequence += 1
                        else:
                            rest.append((*row, *own))
                    if len(rest) >= group:
                        close_rest()
                if rows:
                    yield frame()
        close_rest()
        if rows:
            yield frame()

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInPandas(pack, IDS_SCHEMA if with_ids else PIECE_SCHEMA)
