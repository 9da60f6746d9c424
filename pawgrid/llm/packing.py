"""Packing documents into fixed-length training sequences.

Each partition keeps a few open windows. A document's full-length stretches
become sequences of their own; its rest goes into the open window that it fills
best. When none has room, the fullest window is topped up from the document and
emitted. The windows still open at a partition's end are merged across
partitions, again best fit, largest piece first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawgrid.llm.common import materialize, read
from pawgrid.llm.tokens import WordIds, vocabulary_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
OPEN_WINDOWS = 8
#: A window with less room than this is emitted as it is, rather than filled with a sliver of a document.
LEAST_PIECE = 16
#: Partitions whose last windows are merged in one task.
MERGED_PARTITIONS = 256

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


class OpenWindows:
    """The open windows of one partition: ``place`` returns the sequences that a document completes."""

    def __init__(self, size: int = SEQUENCE_TOKENS, windows: int = OPEN_WINDOWS):
        self.size, self.windows = size, windows
        self.open: list[tuple[int, list]] = []  # room left, pieces (start, length)

    def place(self, doc, n_tokens: int) -> list[list]:
        done, start = [], 0
        while n_tokens - start >= self.size:
            done.append([(doc, start, self.size)])
            start += self.size
        while start < n_tokens:
            rest = n_tokens - start
            fits = [i for i, (room, _) in enumerate(self.open) if room >= rest]
            if fits:
                i = min(fits, key=lambda i: self.open[i][0])
                take = rest
            elif len(self.open) < self.windows:
                self.open.append((self.size, []))
                continue
            else:
                i = min(range(len(self.open)), key=lambda i: self.open[i][0])
                take = self.open[i][0] if self.open[i][0] >= LEAST_PIECE else 0
            room, pieces = self.open[i]
            if take:
                pieces.append((doc, start, take))
                start += take
            self.open[i] = (room - take, pieces)
            if room == take or not fits:
                done.append(self.open.pop(i)[1])
        return done


def _merge(leftovers: pd.DataFrame) -> pd.DataFrame:
    """Best fit, largest first, of the pieces left in open windows."""
    leftovers = leftovers.sort_values(["length", "doc_id", "start", "sequence_id"],
                                      ascending=[False, True, True, True], ignore_index=True)
    rooms: list[int] = []
    places, offsets = [], []
    for length in leftovers["length"]:
        fits = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fits:
            i = min(fits)[1]
        else:
            i = len(rooms)
            rooms.append(SEQUENCE_TOKENS)
        places.append(i)
        offsets.append(SEQUENCE_TOKENS - rooms[i])
        rooms[i] -= length
    group = int(leftovers["part"].iloc[0]) // MERGED_PARTITIONS if len(leftovers) else 0
    return leftovers.assign(sequence_id=[(1 << 62) + (group << 32) + i for i in places], offset=offsets)[_COLUMNS]


def pack(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per piece: where its tokens lie in its document and in its sequence.

    A document is its token ids and one end id; a null text is an empty one, so
    every row gives at least one piece. Repeated rows are packed each; other
    columns are ignored.
    """
    path = vocabulary or vocabulary_path()
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        encoder, windows, n = WordIds(path), OpenWindows(), 0
        ids_of: dict[int, tuple] = {}  # documents with pieces in open windows: id, crc by start, tokens
        serial = 0

        def rows(sequences: list[list], left: bool = False) -> list[tuple]:
            nonlocal n
            out = []
            for pieces in sequences:
                offset = 0
                for doc, start, length in pieces:
                    doc_id, total, sums = ids_of[doc]
                    out.append((doc_id, start, length, sums[start], total, (part << 32) + n, offset, left, part))
                    offset += length
                n += 1
            return out

        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array):
                ids = encoder.ids(text if isinstance(text, str) else None) + end
                serial += 1
                total = len(ids) // 4
                done = windows.place(serial, total)
                own = [p for pieces in [*done, *(pieces for _, pieces in windows.open)] for p in pieces if p[0] == serial]
                ids_of[serial] = (doc_id, total, {s: zlib.crc32(ids[4 * s: 4 * (s + k)]) for _, s, k in own})
                if done:
                    out += rows(done)
                    held = {p[0] for _, pieces in windows.open for p in pieces}
                    ids_of = {k: v for k, v in ids_of.items() if k in held}
            yield _frame(out)
        yield _frame(rows([pieces for _, pieces in windows.open if pieces], left=True))

    placed = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        place, f"{_PIECE}, sequence_id long, offset long, left boolean, part int"))
    merged = (placed.filter("left").groupBy((F.col("part") / MERGED_PARTITIONS).cast("int"))
              .applyInPandas(_merge, f"{_PIECE}, sequence_id long, offset long"))
    return placed.filter("not left").select(*_COLUMNS).unionByName(merged)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=[*_COLUMNS, "left", "part"])
    return out.astype({"doc_id": "Int64"})


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens."""
    return pack(read(spark, root, "documents"))
