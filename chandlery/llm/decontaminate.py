"""Benchmark decontamination with one automaton over all benchmark passages.

Texts are normalised to lower-case words. Every window of consecutive words of a benchmark item becomes
a pattern of one Aho-Corasick automaton, whose letters are whole words, so it stays small. It passes over
each document once, whatever the number of items. Matches are mapped back to places in the original.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.shared import settle, word_count
from chandlery.sources import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_NOT_WORD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
HITS = pa.struct([("n_words", pa.int64()), ("words", pa.list_(pa.int64())), ("items", pa.list_(pa.string())),
                  ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
_built: dict[str, tuple] = {}  # the automaton in use


def normalise(text: bytes) -> list[bytes]:
    """The words of UTF-8 text, with A-Z in lower case."""
    return text.lower().translate(_NOT_WORD).split()


def build_automaton(items: Iterable[tuple[object, bytes | None]], window: int):
    """A number for every word of the items, and one automaton over all their windows, spelt in these numbers.

    Each window leads to its length and the ids of the items that hold it. An item shorter than ``window`` is one
    window; an item without words has none.
    """
    import ahocorasick

    numbers: dict[bytes, int] = {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for item_id, text in items:
        words = tuple(numbers.setdefault(word, len(numbers) + 1) for word in normalise(text or b""))
        own = set() if item_id is None else {str(item_id)}
        for k in range(max(1, len(words) - window + 1) if words else 0):
            pattern = words[k:k + window]
            length, ids = automaton.get(pattern, (0, own))
            if len(ids) > 1:
                ids |= own
            elif not length or not own <= ids:  # sets of one id are shared by all windows of the item
                automaton.add_word(pattern, (len(pattern), ids | own if length else own))
    automaton.make_automaton()
    return numbers, automaton


def scan(text: bytes, numbers: dict[bytes, int], automaton) -> tuple[int, np.ndarray, set[str]]:
    """Number of words, a flag per word that lies in a match, and the ids of matching items."""
    words = normalise(text)
    hit, items = np.zeros(len(words) + 1, np.int64), set()
    if words and numbers:
        for last, (length, ids) in automaton.iter(tuple(numbers.get(word, 0) for word in words)):
            hit[last + 1 - length] += 1
            hit[last + 1] -= 1
            items |= ids
    return len(words), np.cumsum(hit)[:-1] > 0, items


def original_spans(text: str, hit: set[int]) -> list[dict[str, int]]:
    """Stretches of hit words as code points of the original text, end exclusive."""
    spans: list[dict[str, int]] = []
    for k, word in enumerate(WORD.finditer(re.sub("[A-Z]+", lambda m: m[0].lower(), text))):
        if k in hit and k - 1 in hit:
            spans[-1]["end"] = word.end()
        elif k in hit:
            spans.append({"start": word.start(), "end": word.end()})
    return spans


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5,
                       most_words: int = 1_000_000) -> DataFrame:
    """Add to every document how much of it stands in ``benchmark`` (``item_id``, ``text``).

    ``n_hit`` counts words inside any occurrence of a window, ``items`` lists the items found, sorted as
    strings, ``spans`` the places in the original text. A document is contaminated if at least
    ``min_percent`` percent of its words are hit. Null texts have no words and match nothing; an empty
    benchmark matches nothing; repeated rows are judged alike; columns named like an added one are replaced. Items
    without an id hit words, but are not listed.

    Every Python worker holds one automaton, of about 600 bytes per benchmark word. A benchmark of more than
    ``most_words`` words is dealt into parts by item, and each part is scanned for in a pass of its own that adds to
    what the passes before it found.
    """
    added = {"n_words", "n_hit", "n_items", "items", "spans", "contaminated", "_hits"}
    found = documents.select(*[c for c in documents.columns if c not in added])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema)
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    words = items.agg(F.sum(word_count(F.regexp_replace(F.col("text").cast("string"), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", " ")))).first()[0]
    parts = max(1, -(-(words or 0) // most_words))
    for part in range(parts):
        if part:  # passes that ran at once would each hold an automaton
            found = settle(found, "contamination")
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        passages = documents.sparkSession.sparkContext.broadcast([tuple(r) for r in own.collect()])
        found = found.mapInArrow(searcher(passages, window), f"{schema}, _hits struct<n_words: long, words: array<long>, "
                                 "items: array<string>, spans: array<struct<start: long, end: long>>>")
    return (found.withColumns({"n_words": F.col("_hits.n_words"), "n_hit": F.size("_hits.words").cast("long"),
                               "n_items": F.size("_hits.items").cast("long"), "items": F.col("_hits.items"),
                               "spans": F.col("_hits.spans")}).drop("_hits")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))))


def searcher(passages, window: int):
    """A function over record batches that adds, or extends, the column ``_hits``."""
    key = uuid.uuid4().hex

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _built:
            _built.clear()
            _built[key] = build_automaton(passages.value, window)
        for batch in batches:
            earlier = batch.column("_hits").to_pylist() if "_hits" in batch.schema.names else None
            rows = []
            for i, value in enumerate(batch.column("text")):
                text = value.as_py() or ""
                n_words, hit, ids = scan(text.encode(), *_built[key])
                words = set(np.flatnonzero(hit).tolist())
                if earlier:
                    words, ids = words.union(earlier[i]["words"]), ids.union(earlier[i]["items"])
                rows.append({"n_words": n_words, "words": sorted(words), "items": sorted(ids),
                             "spans": original_spans(text, words) if words else []})
            kept = [n for n in batch.schema.names if n != "_hits"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(rows, HITS)], [*kept, "_hits"])

    return search


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(documents, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that are not contaminated, with their own columns. Null and empty texts stay."""
    rows = documents.select(F.struct("*").alias("_row"), "text")
    return find_contamination(rows, read_table(spark, folder, "benchmark")).where(~F.col("contaminated")).select("_row.*")
