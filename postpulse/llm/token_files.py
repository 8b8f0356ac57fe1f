"""Write token ids as binary files and read them back.

Ids are replaced by their rank of frequency in the corpus, so common tokens have
small numbers, and numbers take one to four bytes. Control bytes, two bits for
each number, say how many; they lie apart from the data, so a reader finds the
lengths of four numbers with one table lookup.

A file holds, as little-endian numbers: the magic bytes, the counts of documents,
tokens and distinct ids (8 bytes each), the ids by rank (4 bytes each), each
document's id and number of tokens (8 bytes each), the control bytes and the data.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.tables import documents, map_texts, stored
from postpulse.llm.tokens import encode_texts, tokenizer_file
from postpulse.session import run_folder

MAGIC = b"TOKRANK1"
END_ID = 2
FILE_TOKENS = 16_000_000
#: For each control byte, the bytes of its four numbers.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack_numbers(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    length = 1 + (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[: len(numbers)] = length - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) < length[:, None]
    return control, numbers.view(np.uint8).reshape(-1, 4)[used]


def unpack_numbers(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    length = LENGTHS[control].reshape(-1)[:count]
    numbers = np.zeros((count, 4), np.uint8)
    numbers[np.arange(4) < length[:, None]] = data
    return numbers.reshape(-1).view("<u4")


def file_system(uri: str):
    """The Arrow file system and path of a folder or file that all executors share."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("/") else uri.replace(":", "://", 1))


def encode_file(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray, by_rank: np.ndarray) -> bytes:
    """A file's content. ``by_rank``: the corpus's ids, the most frequent first; the file keeps those it needs."""
    rank = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    numbers = rank[ids]
    table = by_rank[: int(numbers.max(initial=0)) + 1]
    control, data = pack_numbers(numbers)
    head = np.array([len(doc_ids), len(ids), len(table)], "<i8").tobytes()
    parts = [MAGIC, head, table.astype("<u4").tobytes(), doc_ids.astype("<i8").tobytes(), counts.astype("<i8").tobytes()]
    return b"".join([*parts, control.tobytes(), data.tobytes()])


def decode_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_ids, their numbers of tokens, and all ids in a row."""
    stream = io.BytesIO(content)
    if stream.read(8) != MAGIC:
        raise ValueError("not a token file")
    docs, tokens, distinct = np.frombuffer(stream.read(24), "<i8").tolist()
    table = np.frombuffer(stream.read(4 * distinct), "<u4")
    doc_ids = np.frombuffer(stream.read(8 * docs), "<i8")
    counts = np.frombuffer(stream.read(8 * docs), "<i8")
    control = np.frombuffer(stream.read(-(-tokens // 4)), np.uint8)
    return doc_ids, counts, table[unpack_numbers(control, np.frombuffer(stream.read(), np.uint8), tokens)]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode all texts and write them in ascending doc_id order.

    A document is the ids of its whole text (null: empty) and ``end_id``. Rows
    without a doc_id come first and carry the smallest possible id; repeated
    rows are all written. Returns the list of files, a stored table of file,
    place (their order), tokens. Files of failed attempts are not on the list.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = list(encode_texts(batch["text"], tokenizer, end_id))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [i.astype("<u4").tobytes() if i.max() > 0xFFFF else b"\0" + i.astype("<u2").tobytes() for i in ids], "tokens": [len(i) for i in ids]})

    spark = docs.sparkSession
    smallest = F.lit(-(2**63)).cast("long")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), smallest).alias("doc_id"), "text")
    encoded = stored(map_texts(rows, encode, "doc_id long, ids binary, tokens long"), "document_tokens")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for part in map(_ids, batch["ids"]):
                more = np.bincount(part, minlength=len(seen))
                more[: len(seen)] += seen
                seen = more
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"id": used, "n": seen[used]})

    counts = encoded.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    by_rank = counts.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.uint32)
    total = int(counts["n"].sum())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        waiting, size = [], 0

        def flush() -> pd.DataFrame:
            ids = np.concatenate([i for _, i in waiting])
            doc_ids = np.array([d for d, _ in waiting], np.int64)
            name = f"{uuid.uuid4().hex}.tok"
            with system.open_output_stream(f"{root}/{name}") as out:
                out.write(encode_file(doc_ids, np.array([len(i) for _, i in waiting]), ids, by_rank))
            return pd.DataFrame({"file": [name], "first_id": doc_ids[:1], "tokens": [len(ids)]})

        part = 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], map(_ids, batch["ids"])):
                waiting.append((doc_id, ids))
                size += len(ids)
                if size >= FILE_TOKENS:
                    yield flush().assign(part=part)
                    waiting, size, part = [], 0, part + 1
        if waiting:
            yield flush().assign(part=part)

    files = max(1, -(-total // FILE_TOKENS), min(int(spark.conf.get("spark.sql.shuffle.partitions")), total // 1_000_000))
    ordered = encoded.select("doc_id", "ids").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInPandas(write, "file string, first_id long, tokens long, part long"), "token_files")


def _ids(stored_ids: bytes) -> np.ndarray:
    """Ids as the stored table keeps them: two bytes each after a zero byte, or else four bytes each."""
    return np.frombuffer(stored_ids[1:], "<u2") if len(stored_ids) % 2 else np.frombuffer(stored_ids, "<u4")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Decode the listed files: doc_id, start (tokens of all documents before it), n_tokens, ids_crc32."""
    listed = files.orderBy("first_id", "part").toPandas()
    starts = dict(zip(listed["file"], (listed["tokens"].cumsum() - listed["tokens"]).tolist()))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = file_system(folder)
        for batch in batches:
            for name in batch["file"]:
                with system.open_input_stream(f"{root}/{name}") as source:
                    doc_ids, counts, ids = decode_file(source.read())
                ends = np.cumsum(counts)
                checks = [zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends.tolist(), counts.tolist())]
                yield pd.DataFrame({"doc_id": doc_ids, "start": starts[name] + ends - counts, "n_tokens": counts, "ids_crc32": checks})

    spread = files.select("file").repartition(max(1, len(listed)))
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in the token files of the whole corpus."""
    folder = run_folder(spark, "tokens")
    return read_token_files(write_token_files(documents(spark, tables_dir), folder, tokenizer_file()), folder)
