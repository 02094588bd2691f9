"""Token ids of documents in compact binary files, in the order of their ids.

A file holds the ids of many documents in blocks of ``BLOCK``. A block stores
what its ids exceed their minimum by, in as many bits as ``PERCENTILE`` percent
of them need; the few that need more keep their upper bits in an exception list.
A directory says where each block starts, so any span of ids can be read alone.

    header      "PFOR", then five numbers of 16 hexadecimal digits: partition,
                file within it, ids, blocks, bytes of all blocks
    directory   one entry of ``ENTRY`` for each block
    blocks      packed bits, places of the exceptions, their upper bits
    documents   Arrow stream: id and number of token ids of each document
    line feed

Spark's own writer stores the files, each whole or not at all, so a lost
executor or a task that runs twice leaves none behind.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.bpe import tokenizer_file
from paylens.llm.columns import keyed_text, slices, small_batches
from paylens.session import new_run_folder

BLOCK = 128
PERCENTILE = 90
ENTRY = np.dtype([("minimum", "<u4"), ("start", "<u8"), ("width", "u1"), ("exceptions", "u1")])
MARK, DIGITS, NUMBERS = b"PFOR", 16, 5
HEADER = len(MARK) + DIGITS * NUMBERS
END_ID = 2
# Ids in a file, about: the last document may exceed it. One task holds one file.
IDS_PER_FILE = 8_000_000
# Blocks packed or unpacked at once.
RUN = 4096
# Pieces of texts that a worker remembers, and as many older ones.
REMEMBERED_PIECES = 300_000
STOPS = (",", ".")
# Words that are encoded as one text.
WORDS_TOGETHER = 500
# All versions of Unicode agree on what is a letter or a number before this one.
LATIN_END = "\u0250"


# --- packing ------------------------------------------------------------------


def _pack_run(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directory and bytes of the blocks of ``ids``; the last block is filled
    up with its last id."""
    grid = np.pad(ids, (0, -len(ids) % BLOCK), mode="edge").reshape(-1, BLOCK)
    entries = np.zeros(len(grid), ENTRY)
    entries["minimum"] = grid.min(axis=1)
    above = grid - entries["minimum"][:, None]
    bits = np.frexp(above.astype(np.float64))[1]
    most = -(-BLOCK * PERCENTILE // 100) - 1
    width = np.partition(bits, most, axis=1)[:, most].astype(np.int64)
    outside = bits > width[:, None]
    exceptions = outside.sum(axis=1)
    sizes = width * BLOCK // 8 + 5 * exceptions
    start = np.cumsum(sizes) - sizes
    entries["start"], entries["width"], entries["exceptions"] = start, width, exceptions

    data = np.zeros(sizes.sum(), np.uint8)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        octets = above[rows].astype("<u4").view(np.uint8).reshape(len(rows), BLOCK, 4)
        low = np.unpackbits(octets, axis=2, count=int(w), bitorder="little").reshape(len(rows), -1)
        data[start[rows][:, None] + np.arange(w * BLOCK // 8)] = np.packbits(low, axis=1, bitorder="little")
    row, place = np.nonzero(outside)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    lists = start[row] + width[row] * BLOCK // 8
    data[lists + nth] = place
    upper = (above[row, place] >> width[row].astype(np.uint32)).astype("<u4").view(np.uint8).reshape(-1, 4)
    data[(lists + exceptions[row] + 4 * nth)[:, None] + np.arange(4)] = upper
    return entries, data


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The directory and the bytes of all blocks of ``ids`` (unsigned, 32 bits)."""
    entries, data, size = [np.zeros(0, ENTRY)], [np.zeros(0, np.uint8)], 0
    for at in range(0, len(ids), RUN * BLOCK):
        some, packed = _pack_run(ids[at : at + RUN * BLOCK])
        some["start"] += np.uint64(size)
        size += len(packed)
        entries.append(some), data.append(packed)
    return np.concatenate(entries), np.concatenate(data)


def _unpack_run(entries: np.ndarray, data: np.ndarray) -> np.ndarray:
    start, width, exceptions = (entries[c].astype(np.int64) for c in ("start", "width", "exceptions"))
    ids = np.zeros((len(entries), BLOCK), "<u4")
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        packed = data[start[rows][:, None] + np.arange(w * BLOCK // 8)]
        low = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK, w)
        octets = np.packbits(low, axis=2, bitorder="little")
        ids.view(np.uint8).reshape(len(ids), BLOCK, 4)[rows, :, : octets.shape[2]] = octets
    row = np.repeat(np.arange(len(entries)), exceptions)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    lists = start[row] + width[row] * BLOCK // 8
    upper = data[(lists + exceptions[row] + 4 * nth)[:, None] + np.arange(4)].copy().view("<u4").reshape(-1)
    ids[row, data[lists + nth]] |= upper << width[row].astype(np.uint32)
    return (ids + entries["minimum"][:, None]).reshape(-1)


class TokenFile:
    """Reads the content of one file."""

    def __init__(self, content: bytes):
        numbers = [int(content[at : at + DIGITS], 16) for at in range(len(MARK), HEADER, DIGITS)]
        if content[: len(MARK)] != MARK:
            raise ValueError("not a file of token ids")
        self.partition, self.number, self.size, blocks, length = numbers
        self.entries = np.frombuffer(content, ENTRY, blocks, HEADER)
        begin = HEADER + self.entries.nbytes
        self.data = np.frombuffer(content, np.uint8, length, begin)
        self.documents = pa.ipc.open_stream(pa.py_buffer(content)[begin + length :]).read_all()

    def ids(self, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids from place ``first`` up to ``last``; only their blocks are unpacked."""
        last = self.size if last is None else last
        ids, begin, end = [np.zeros(0, "<u4")], first // BLOCK, -(-last // BLOCK)
        for at in range(begin, end, RUN):
            ids.append(_unpack_run(self.entries[at : min(at + RUN, end)], self.data))
        return np.concatenate(ids)[first - begin * BLOCK : last - begin * BLOCK]


def file_content(partition: int, number: int, ids: np.ndarray, documents: pa.Table) -> bytes:
    """A file without its closing line feed, which Spark's writer adds."""
    entries, data = pack(ids)
    numbers = (partition, number, len(ids), len(entries), len(data))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema) as stream:
        stream.write_table(documents)
    return b"".join([MARK, *(b"%016x" % n for n in numbers), entries.tobytes(), data, sink.getvalue()])


# --- encoding -----------------------------------------------------------------


class TextEncoder:
    """Encodes texts with the tokenizers library, to bytes of 32-bit ids.

    A vocabulary whose tokens never reach across white space gives a text the
    tokens of its pieces between spaces, so a piece that comes again is not
    encoded again. Of a word with a comma or full stop only the word is new.
    If the vocabulary marks the tokens that end a word, many new words are
    encoded as one text and told apart by these tokens."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        alone, stop, together = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("a", ".", "a a\na."))
        self.by_piece = together == 3 * alone + stop
        mark = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        if mark:
            self.ends_word[[token for text, token in vocabulary.items() if text.endswith(mark)]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """As :meth:`encode_whole`, for words of Latin letters only."""
        found = []
        for at in range(0, len(words), WORDS_TOGETHER):
            some = words[at : at + WORDS_TOGETHER]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.uint32)
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(ends) != len(some) or ends[-1] != 4 * len(ids):
                found += self.encode_whole(some)
                continue
            data = ids.tobytes()
            found += [data[a:b] for a, b in zip([0, *ends], ends)]
        return found

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        found = []
        for at in range(0, len(texts), 5_000):
            batch = self.tokenizer.encode_batch_fast(texts[at : at + 5_000], add_special_tokens=False)
            found += [array("I", e.ids).tobytes() for e in batch]
        return found

    def learn(self, pieces: Iterable[str]) -> None:
        """Make the tokens of new pieces known."""
        new, stopped = set(), []
        for piece in pieces:
            if piece in self.older:
                self.known[piece] = self.older[piece]
            elif piece[-1:] in STOPS and piece[:-1].isalnum() and piece[-2] < LATIN_END:
                stopped.append(piece)
                new.add(piece[:-1])
            else:
                new.add(piece)
        words, others = [], []
        for piece in new.union(STOPS).difference(self.known):
            (words if piece.isalpha() and max(piece) < LATIN_END else others).append(piece)
        self.known.update(zip(words, self.encode_words(words)))
        self.known.update(zip(others, self.encode_whole(others)))
        self.known.update([(p, self.known[p[:-1]] + self.known[p[-1]]) for p in stopped])

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_piece:
            return self.encode_whole(texts)
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known, self.older = {}, self.known
        self.learn(set(chain.from_iterable(split)).difference(self.known))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks that a Python worker runs, with the pieces it knows."""
    return TextEncoder(definition)


# --- tables -------------------------------------------------------------------


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID, ids_per_file: int = IDS_PER_FILE,
    id_column: str = "doc_id", text_column: str = "text",
) -> None:
    """Encode every whole text and write its ids, closed by ``end_id``, to new
    files in ``folder``, in ascending order of the documents' ids.

    Null ids come first; rows that share an id follow a hash of their text. A
    null or empty text has the closing id only. An empty table gives no files;
    other columns are ignored."""
    with open(tokenizer or tokenizer_file(), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition, number = text_encoder(definition.value), TaskContext.get().partitionId(), 0
        held: list[bytes] = []
        keys: list[pa.Array] = []
        size = 0

        def close() -> pa.RecordBatch:
            counts = pa.array([len(ids) // 4 for ids in held], pa.int64())
            documents = pa.table({"key": pa.chunked_array(keys), "n_tokens": counts})
            content = file_content(partition, number, np.frombuffer(b"".join(held), "<u4"), documents)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["content"])

        for batch in batches:
            for part in slices(batch, "text"):
                found = [ids + end for ids in encoder.encode(part.column("text").to_pylist())]
                held += found
                keys.append(part.column("key"))
                size += sum(map(len, found)) // 4
                if size >= ids_per_file:
                    yield close()
                    held, keys, size, number = [], [], 0, number + 1
        if held:
            yield close()

    order = [F.col("key"), F.xxhash64("text")]
    rows = keyed_text(docs, id_column, text_column).repartitionByRange(*order).sortWithinPartitions(*order)
    files = rows.mapInArrow(run, "content binary").select(F.col("content").cast("string"))
    files.write.option("maxRecordsPerFile", 1).option("compression", "none").text(folder)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return small_batches(spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(folder))


def file_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file: its ``path`` and ``start``, the number of ids in all
    files before it. The window holds one row for some millions of ids."""
    def number(nth: int):
        return F.conv(F.substring("content", len(MARK) + 1 + nth * DIGITS, DIGITS).cast("string"), 16, 10).cast("long")

    headers = _files(spark, folder).select("path", number(0).alias("partition"), number(1).alias("file"), number(2).alias("ids"))
    before = F.expr("sum(ids) over (order by partition, file rows between unbounded preceding and 1 preceding)")
    return headers.select("path", F.coalesce(before, F.lit(0)).alias("start"))


def read_tokens(spark: SparkSession, folder: str, id_column: str = "doc_id", id_type: str = "long") -> DataFrame:
    """One row per document in the files: its id, ``start`` (ids of all
    documents before it) and ``tokens`` (its ids, 4 bytes each, lowest first)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, start in zip(batch.column("content"), batch.column("start").to_pylist()):
                file = TokenFile(content.as_buffer().to_pybytes())
                ends = np.cumsum([0, *file.documents["n_tokens"].to_pylist()])
                at = 0
                while at < len(ends) - 1:
                    to = max(at + 1, int(np.searchsorted(ends, ends[at] + RUN * BLOCK, side="right")) - 1)
                    ids = file.ids(int(ends[at]), int(ends[to]))
                    places = pa.py_buffer((4 * (ends[at : to + 1] - ends[at])).astype(np.int32))
                    tokens = pa.Array.from_buffers(pa.binary(), to - at, [None, places, pa.py_buffer(np.ascontiguousarray(ids))])
                    key = file.documents["key"].slice(at, to - at).combine_chunks()
                    yield pa.RecordBatch.from_arrays([key, pa.array(start + ends[at:to]), tokens], names=["key", "start", "tokens"])
                    at = to

    # Stored first, the index is known to be small, and no file is moved to join it.
    index = f"{new_run_folder(spark, 'token-files')}/index"
    file_index(spark, folder).write.parquet(index)
    rows = _files(spark, folder).select("path", "content").join(spark.read.parquet(index), "path").select("content", "start")
    return rows.mapInArrow(run, f"key {id_type}, start long, tokens binary").withColumnRenamed("key", id_column)


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents and describe each document as read
    back from the files."""
    folder = f"{new_run_folder(spark, 'token-files')}/ids"
    write_tokens(spark.read.parquet(f"{tables}/documents.parquet"), folder)
    tokens = read_tokens(spark, folder)
    size = (F.octet_length("tokens") / 4).cast("long")
    return tokens.select("doc_id", "start", size.alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
