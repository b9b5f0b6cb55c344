"""Token-id output: flat unsigned integer files beside 64-bit document offsets.

A shard is three files that a training loader can memory-map: ``.ids`` holds the token ids of all
its documents end to end, in 16 bits each if the vocabulary allows and else in 32, ``.ends`` the number of ids up to the end of each document, ``.docs`` the
document ids. Shards follow each other in the order asked for; where a shard's first id stands in the
whole corpus is the sum of the shards before it.
"""

from __future__ import annotations

import os
import re
import sys
import uuid
import zlib
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.llm.shared import work_folder
from chandlery.sources import read_table

NO_DOC_ID = np.iinfo(np.int64).min  # stands for a null document id in ``.docs``
_loaded: dict[tuple[str, bool], "Encoder"] = {}


class Encoder(dict):
    """Encodes texts piece by piece, remembering the ids of pieces seen before.

    A byte-level tokenizer never joins characters across a space that follows a letter or sign, so
    a text is cut before its single spaces and a piece met again need not be encoded again. Texts
    with neighbouring white space are encoded whole. The pieces met first are the common ones, so
    once ``most_pieces`` are known no more are remembered. A special token written out in a text becomes that
    token, or ordinary letters with ``special_as_text``.
    """

    def __init__(self, path: str, special_as_text: bool = False, most_pieces: int = 800_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.kind, self.code = ("<u2", "H") if self.tokenizer.get_vocab_size() <= 1 << 16 else ("<u4", "I")
        self.most_pieces = most_pieces

    def whole(self, text: str) -> bytes:
        ids = array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids)
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self.whole(" " + piece)
        if len(self) < self.most_pieces:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids, end to end, as little-endian integers of ``kind``."""
        if re.search(r"\s\s", text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))


def encoder(path: str, special_as_text: bool = False) -> Encoder:
    """The encoder of a tokenizer file, loaded once per worker process."""
    if (path, special_as_text) not in _loaded:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _loaded[path, special_as_text] = Encoder(path, special_as_text)
    return _loaded[path, special_as_text]


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int = 2,
                      shards: int | None = None, order: Sequence[str] = ("doc_id",), special_as_text: bool = False) -> DataFrame:
    """Encode ``documents`` (``doc_id``, ``text``) into shards under ``folder``; return the shard list.

    ``folder`` must be storage that all executors share. Every task writes under a name of its own
    and reports it, so a task that runs twice leaves a file that no list names, never a damaged one.
    The list has a row per shard: ``shard``, ``name``, ``kind`` of integer, ``n_docs``, ``n_tokens`` and ``base``, the number
    of ids before it. ``special_as_text`` is for texts that must not smuggle in special tokens. Documents go by the columns ``order``, ascending and null first; equal ones by text. A null text
    is empty.
    """
    shards = shards or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (documents.select(*dict.fromkeys(["doc_id", *order]), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange(shards, *order, F.xxhash64("text")).sortWithinPartitions(*order, "text")
               .select("doc_id", "text", F.spark_partition_id().alias("shard")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer, special_as_text)
        end = np.array([end_id], tokens.kind).tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        name, shard, docs, ends = uuid.uuid4().hex, None, [], []
        out, total = None, 0
        for batch in batches:
            for doc_id, text, shard in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}.ids")
                ids = tokens.encode(text) + end
                out.write(ids)
                total += len(ids) // len(end)
                docs.append(NO_DOC_ID if doc_id is None else doc_id)
                ends.append(total)
        if out is None:
            return
        out.close()
        for kind, values in (("ends", np.array(ends, "<u8")), ("docs", np.array(docs, "<i8"))):
            with store.open_output_stream(f"{root}/{name}.{kind}") as file:
                file.write(values.tobytes())
        yield pa.RecordBatch.from_pydict({"shard": [shard], "name": [name], "kind": [tokens.kind], "n_docs": [len(docs)], "n_tokens": [total]},
                                         pa.schema([("shard", pa.int32()), ("name", pa.string()), ("kind", pa.string()),
                                                    ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    listed = ordered.mapInArrow(write, "shard int, name string, kind string, n_docs long, n_tokens long")
    listed.write.parquet(f"{folder}/list")  # one row per shard
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (documents.sparkSession.read.schema(listed.schema).parquet(f"{folder}/list")
            .withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))))


def open_ids(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """The ids of one shard, memory-mapped where the storage is mounted."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of its ids in 32 bits."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, kind, base in zip(*(batch.column(i).to_pylist() for i in range(3))):
                ids = open_ids(store, f"{root}/{name}.ids", kind)
                with store.open_input_file(f"{root}/{name}.ends") as file:
                    ends = np.frombuffer(file.read(), "<u8").astype(np.int64)
                with store.open_input_file(f"{root}/{name}.docs") as file:
                    docs = np.frombuffer(file.read(), "<i8")
                starts = np.concatenate([[0], ends[:-1]])
                crcs = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, mask=docs == NO_DOC_ID), pa.array(starts + base), pa.array(ends - starts),
                     pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = shards.select("name", "kind", "base").repartition(max(1, shards.count()))  # a task for each shard
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_output(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None,
                 order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Write the token files of ``documents``, sorted by ``order``, to the shared folder and describe them, read back.

    ``tokenizer`` is the path of a tokenizer file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = work_folder(spark, "tokens")
    return read_token_files(write_token_files(documents, tokenizer, folder, order=order), folder)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's ids stand in the token files, with their number and checksum."""
    return token_output(spark, read_table(spark, folder, "documents"))
