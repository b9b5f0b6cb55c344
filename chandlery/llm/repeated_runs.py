"""Periodic runs: stretches of text that repeat themselves word by word, found as the words come in.

A run is a stretch whose words equal those one period earlier, at least twice round, and that no neighbouring word
extends. Each completed block of 4, 8, 16, ... words is a catcher that watches the distances suiting its size. If the block
stood there before, the suffixes at that distance are compared to see where the repeat began, which tells the word that
would complete a square. If that word comes and the square holds, a run has begun, and each further word extends or ends it.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FOUND = pa.struct([("n_words", pa.int64()), ("collapsed", pa.string()),
                   ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])))])


def find_runs(words: Sequence[bytes], min_length: int = 12) -> list[tuple[int, int, int]]:
    """All runs of at least ``min_length`` words as (start, length, smallest period), sorted.

    A repeat at distance p that makes such a run lasts for at least ``max(p, min_length - p)`` words. So it covers a whole
    block of about p / 4 to p / 2 words that starts at a multiple of its size, and that block watches distance p. Shorter
    distances than any block watches are searched at every word.
    """
    numbers: dict[bytes, int] = {}
    ids = array("i", [numbers.setdefault(w, len(numbers)) for w in words])
    held, width = ids.tobytes(), ids.itemsize
    gram = 1 << (max(1, (min_length + 1) // 2).bit_length() - 1)  # size of the smallest blocks
    seen: set[bytes] = set()
    known = 0  # length of the longest suffix made of word groups met before
    caught: dict[int, int] = {}  # period: where its latest repeat began
    due: dict[int, list[int]] = {}  # word that would complete a square: periods
    active: dict[int, int] = {}  # period of a run in progress: where its repeat began
    runs: dict[tuple[int, int], int] = {}

    def same(start: int, end: int, p: int) -> bool:
        return held[start * width:end * width] == held[(start - p) * width:(end - p) * width]

    def close(p: int, end: int) -> None:
        start = active.pop(p) - p
        if end - start >= min_length:
            runs[start, end] = min(p, runs.get((start, end), p))

    def catch(p: int, block: int) -> None:
        """The last ``block`` words equal those ``p`` earlier: find where that began and wait for the square."""
        if p in active or any(p % q == 0 and began - q <= end - block - p for q, began in active.items()):
            return  # known, or a multiple of the period of a run that holds both
        start, step = end - block, 1
        while step:
            if start - step >= p and same(start - step, start, p):
                start, step = start - step, step * 2
            else:
                step //= 2
        if caught.get(p) != start:
            caught[p] = start
            if start + p <= end:
                active[p] = start
            else:
                due.setdefault(start + p, []).append(p)

    def search(size: int, near: int, far: int) -> None:
        """Catch the block of the last ``size`` words where it stood ``near`` to ``far`` words before."""
        begin = end - size
        low, last = max(0, begin - far), begin - near
        for q, began in active.items():
            if q <= size:  # within this run the block recurs only at multiples of q
                last = min(last, began - q - 1)
        block, stop = held[begin * width:end * width], (last + size) * width
        at = held.find(block, low * width, stop) if low <= last else -1
        while at >= 0:
            if at % width == 0:
                catch(begin - at // width, size)
            at = held.find(block, at + 1, stop)

    for end, word in enumerate(ids, 1):  # ``end`` words have been read
        if active:
            for p in [p for p in active if ids[end - 1 - p] != word]:
                close(p, end - 1)
        if end in due:
            for p in sorted(due.pop(end)):
                if p not in active and caught[p] == end - p and same(end - p, end, p):
                    active[p] = end - p
        if end < gram:
            continue
        group = held[(end - gram) * width:end * width]
        if group not in seen:
            seen.add(group)
            known = gram - 1
            continue
        known += 1
        search(gram, 1, 2 * gram - 2)
        size = gram
        while size <= known and end % size == 0:
            search(size, 2 * size - 1, 4 * size - 2)
            size *= 2
    for p in list(active):
        close(p, len(ids))
    return sorted((start, end - start, p) for (start, end), p in runs.items())


def collapse(words: Sequence[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, with each run cut to its first round."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        if end > at:
            kept += words[at:max(at, start)]
            at = end
    return b" ".join([*kept, *words[at:]])


def find_repeats(documents: DataFrame, min_length: int = 12) -> DataFrame:
    """Add to every document its periodic ``runs``, ``n_words`` and ``collapsed``, the text without the repeats.

    Words are separated by ASCII white space. ``runs`` lists start (word number from 0), length and period, sorted. Null and
    empty texts have no words, no runs and an empty collapsed text. Repeated rows are treated alike; columns named like
    an added one are replaced.
    """
    added = {"n_words", "runs", "collapsed"}
    held = documents.select(F.struct(*[f"`{c}`" for c in documents.columns if c not in added]).alias("row"),
                            F.col("text").cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part, rows = batch.slice(start, 512), []
                for text in part.column("text"):
                    words = (text.as_py() or b"").split()
                    runs = find_runs(words, min_length)
                    rows.append((len(words), collapse(words, runs).decode("utf-8", "replace"),
                                 [dict(zip(("start", "length", "period"), r)) for r in runs]))
                found = pa.array([dict(zip(("n_words", "collapsed", "runs"), r)) for r in rows], FOUND)
                yield pa.RecordBatch.from_arrays([part.column("row"), found], ["row", "found"])

    added_fields = "found struct<n_words: long, collapsed: string, runs: array<struct<start: long, length: long, period: long>>>"
    return held.mapInArrow(run, StructType([held.schema["row"], *StructType.fromDDL(added_fields)])).select("row.*", "found.*")


def repeat_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period. Without runs its columns are null.
    """
    best = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"),
                    lambda a, r: F.when(a.isNull() | (r["length"] > a["length"]), r).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return (find_repeats(documents.select("doc_id", "text")).withColumn("_best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
                    F.floor(1000 * F.col("_best.length") / F.col("_best.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
