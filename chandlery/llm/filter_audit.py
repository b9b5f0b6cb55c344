"""How text filters interact: what each removes in every possible order of applying them.

The documents of a part are counted by which filters they fail, two outcomes per filter, which gives a small
table with one axis of length two per filter. Every figure of every order is then a contraction of that table
that selects pass, fail or all along each axis. So the documents are read once, whatever the number of orders.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.exact_copies import group_copies, text_digest
from chandlery.sources import read_table

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
_LATER_BYTES = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first


def selections(n: int) -> tuple[list[tuple[int, ...]], dict[str, np.ndarray]]:
    """All orders of ``n`` filters, and for each figure what it selects by order and step, filter and outcome."""
    orders = list(permutations(range(n)))
    chosen = {name: np.empty((len(orders) * n, n, 2), np.int64) for name in ("kept", "removed", "failing", "only")}
    for row, (order, step) in enumerate((order, step) for order in orders for step in range(n)):
        for place, axis in enumerate(order):
            here = place == step
            chosen["kept"][row, axis] = PASS if place <= step else ALL
            chosen["removed"][row, axis] = FAIL if here else PASS if place < step else ALL
            chosen["failing"][row, axis] = FAIL if here else ALL
            chosen["only"][row, axis] = FAIL if here else PASS
    return orders, chosen


def contract(counts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """``counts`` has axes part, kind of count, then one per filter; the result part, kind, order and step."""
    n = chosen.shape[1]
    selectors = [x for axis in range(n) for x in (chosen[:, axis], [n + 2, axis + 2])]
    return np.einsum(counts, list(range(n + 2)), *selectors, [0, 1, n + 2], optimize="greedy")


def audit_filters(judged: DataFrame, part: str, filters: Sequence[str], lost: Sequence[str] = ()) -> DataFrame:
    """What each filter does in every order of applying ``filters``, per value of ``part``.

    ``judged`` has a row per document with boolean columns: those of ``filters`` are true where the document
    fails, those of ``lost`` mark documents whose loss is of interest. Null counts as false, and a null part as
    the empty string. One row per part, order and step (from 1): ``filter_order`` (the names in order),
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing, but removed before),
    ``unique_fails`` (failing this filter only), ``<name>_lost`` per name in ``lost``, and ``shapley``, what the
    step's filter removes summed over all orders. An empty table gives no rows. The number of orders grows with the
    factorial of the number of filters, so this is for a handful of them.
    """
    n, flag = len(filters), {c: F.coalesce(F.col(f"`{c}`"), F.lit(False)) for c in (*filters, *lost)}
    cell = sum((flag[c].cast("int") * 2 ** (n - 1 - k) for k, c in enumerate(filters)), F.lit(0))
    kinds = [F.count("*"), *(F.count_if(flag[c]) for c in lost)]
    counts = (judged.groupBy(F.coalesce(F.col(f"`{part}`"), F.lit("")).alias("part"), cell.alias("cell"))
              .agg(F.array(*kinds).alias("counts"))
              .groupBy("part").agg(F.collect_list(F.struct("cell", "counts")).alias("cells")))  # at most 2 ** n cells
    orders, chosen = selections(n)
    names = ["".join(filters[axis] for axis in order) for order in orders for _ in range(n)]
    steps = np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))
    axis_of = np.array(orders).reshape(-1)
    figures = ["kept", "removed", "redundant", "unique_fails", *(f"{c}_lost" for c in lost), "shapley"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                table = np.zeros((1, 1 + len(lost), 2 ** n), np.int64)
                for c in cells:
                    table[0, :, c["cell"]] = c["counts"]
                table = table.reshape(1, 1 + len(lost), *(2,) * n)
                kept, removed, failing, only = (contract(table, c)[0] for c in chosen.values())
                shapley = np.array([removed[0, axis_of == axis].sum() for axis in range(n)])[axis_of]
                values = [kept[0], removed[0], failing[0] - removed[0], only[0], *removed[1:], shapley]
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(names), pa.string()), pa.array(names), pa.array(steps),
                                                  *map(pa.array, values)], ["part", "filter_order", "step", *figures])

    return counts.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"`{f}` long" for f in figures))


def failed_rules(text: bytes) -> tuple[bool, bool, bool, bool]:
    """Whether a text is short, repeats its words, shouts, or holds symbols of markup."""
    words = text.split()
    size = len(text.translate(None, _LATER_BYTES))
    return (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * (len(text) - len(text.translate(None, CAPITALS))) > 2 * size, len(text.translate(None, SYMBOLS)) < len(text))


def judge_documents(documents: DataFrame) -> DataFrame:
    """Each document's id and source with the filters it fails.

    A: under 200 words. B: under half of the words are distinct. C: over 2% of the characters are A-Z.
    D: holds any of ``#$%&*|``. E: a document with a smaller id has the same text. A null text is an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed = [failed_rules(t.as_py() or b"") for t in batch.column("text")]
            flags = [pa.array([f[k] for f in failed], pa.bool_()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *flags], [*batch.schema.names[:3], *"ABCD"])

    rows = documents.select("doc_id", F.col("source").cast("string").alias("source"), text_digest(F.col("text"), any_case=False).alias("digest"),
                            F.col("text").cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    flags = rows.mapInArrow(run, f"doc_id {id_type}, source string, digest binary, A boolean, B boolean, C boolean, D boolean")
    return group_copies(flags).select("doc_id", "source", *"ABCD", (F.col("doc_id") > F.col("keep_id")).alias("E"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction of five filters on the documents of every source, with the good and toxic documents lost."""
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    judged = judge_documents(read_table(spark, folder, "documents")).join(labels, "doc_id", "left")
    return audit_filters(judged, "source", "ABCDE", ["good", "toxic"])
