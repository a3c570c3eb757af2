"""Token ids of a corpus as bit-packed blocks, with random access.

Every id takes the fewest bits that hold the vocabulary. A file's rows are
blocks of whole documents in ascending ``doc_id`` order. A block's value is

    magic ``TIDS``, format 1, bits an id (u1, u1), documents (u4),
    where each document starts in the block's ids, and their total (u8 each),
    the ids, ``bits`` each, most significant bit first, padded to a whole byte

with little-endian header numbers. Blocks are rows of Parquet files, so Spark
commits them whole, a lost task is written again, and any store that Spark
reaches can hold them. Id ``i`` of a block lies at bit ``i * bits``, so a reader
unpacks any range without what stands before it.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.shared import offsets
from salesmart.llm.tokens import encoder

MAGIC = b"TIDS\x01"
END_ID = 2
BLOCK_IDS = 1 << 20
#: ``start``: ids of the part before the block.
BLOCKS = "part int, start long, n_tokens long, doc_ids array<long>, ids binary"
BLOCK_COLUMNS = [c.split()[0] for c in BLOCKS.split(", ")]
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits`` bits each."""
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    wide = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(wide, axis=1)[:, 32 - bits:]).tobytes()


def unpack_bits(packed: memoryview | bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from id ``start`` on; reads only the bytes that hold them."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f">u{bits // 8}", count, start * bits // 8).astype("<u4")
    first, skip = divmod(start * bits, 8)
    raw = np.frombuffer(packed, np.uint8, (skip + count * bits + 7) // 8, first)
    own = np.unpackbits(raw)[skip:skip + count * bits].reshape(count, bits)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits:] = own
    return np.packbits(wide, axis=1).view(">u4").ravel().astype("<u4")


def write_block(documents: list[np.ndarray], bits: int) -> bytes:
    """One block's value from its documents' ids."""
    ids = np.concatenate(documents) if documents else np.empty(0, np.uint32)
    return b"".join([MAGIC, bytes([bits]), np.uint32(len(documents)).astype("<u4").tobytes(),
                     offsets([len(d) for d in documents]).astype("<u8").tobytes(),
                     pack_bits(ids, bits)])


class Block:
    """Reads documents from a block's value."""

    def __init__(self, value: bytes):
        if value[:5] != MAGIC:
            raise ValueError("not a block of token ids")
        self.bits = value[5]
        n = int(np.frombuffer(value, "<u4", 1, 6)[0])
        self.starts = np.frombuffer(value, "<u8", n + 1, 10).astype(np.int64)
        self.packed = memoryview(value)[10 + 8 * (n + 1):]

    def document(self, n: int) -> np.ndarray:
        start, end = self.starts[n:n + 2].tolist()
        return unpack_bits(self.packed, self.bits, start, end - start)


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None,
                      end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Writes the ids of ``docs`` (``doc_id``, ``text``) to a new folder, in
    ascending ``doc_id`` order over its parts and blocks.

    A null or empty text is the end id alone. Repeated rows are written each on
    its own, null ``doc_id`` come first, and other columns are not read.
    ``tokenizer`` is a ``tokenizers`` file, by default the 50k byte vocabulary in
    the folder that TOKENIZER_DIR names where the task runs.
    """
    types = (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())

    def run(batches):
        tokens = encoder(tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
        bits = max(tokens.vocabulary - 1, end_id, 1).bit_length()
        part, start, doc_ids, held, total = TaskContext.get().partitionId(), 0, [], [], 0

        def block():
            row = part, start, total, doc_ids, write_block(held, bits)
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)],
                                              names=BLOCK_COLUMNS)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(tokens.encode(text.as_py()), tokens.dtype.type(end_id))
                doc_ids.append(doc_id)
                held.append(ids)
                total += len(ids)
                if total >= block_ids:
                    yield block()
                    start, doc_ids, held, total = start + total, [], [], 0
        if held:
            yield block()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, BLOCKS).write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of a folder of token files: its id, how many ids
    stand before it, its number of ids, and the crc32 of its ids as little-endian
    32-bit integers."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each part, of which there are as many as tasks that wrote.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before = dict(zip([r["part"] for r in parts], offsets([r["n"] for r in parts]).tolist()))

    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                block = Block(r["ids"])
                crc = [zlib.crc32(block.document(n)) for n in range(len(r["doc_ids"]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(r["doc_ids"], pa.int64()),
                     pa.array(block.starts[:-1] + before[r["part"]] + r["start"]),
                     pa.array(np.diff(block.starts)), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(run, DOCUMENTS)
