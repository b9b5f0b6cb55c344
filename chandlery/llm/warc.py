"""Web archives: WARC files written by Spark, read back, and merged into one capture index.

Each task writes its pages, sorted by URL key and time, as archives of its own: a sorted run. Reading
an archive gives index entries in that order. The entries are then dealt out by ranges of URL key, time
and page, and a loser tree merges the runs of each range, so capture histories are in order globally.

Spark's text writer makes the archives: a record is one string and the line separator is the two empty
lines that end a WARC record. So archives can lie in any storage that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.shared import work_folder
from chandlery.sources import read_table

RECORD_END = "\r\n\r\n"
ENTRY = pa.schema([
    ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("archive", pa.string()),
    ("offset", pa.int64())])
ENTRY_SQL = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
             "record_type string, refers_to long, archive string, offset long")


def url_key(url: Column) -> Column:
    """The URL without scheme and ``www``, host parts reversed, so that a site's pages sort together."""
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(www\d*\.)?", "")
    host = F.regexp_extract(rest, r"^[^/?#:]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                    F.substring(rest, F.char_length(host) + 1, F.char_length(rest)))


def write_archives(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z", least_bytes: int = 0,
                   most_records: int = 20_000) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files.

    Of pages whose payloads are equal and have at least ``least_bytes`` bytes, the one with the smallest id is
    a response; the others are revisits, which name it instead of repeating the payload. A null html is an
    empty payload. Pages without an id are revisits if any equal page has one. A column ``captured_at`` gives
    the capture times; without it all pages share the time given. No file holds over ``most_records`` records.
    """
    time = F.col("captured_at").cast("string") if "captured_at" in pages.columns else F.lit(captured_at)
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20]", "%20").alias("url"), payload.alias("html"),
                        F.coalesce(time, F.lit(captured_at)).alias("time"), F.sha1(payload.cast("binary")).alias("digest"))
    repeated = (pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("n"))
                .where(F.col("n") >= least_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    linked = rows.join(repeated, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))

    def line(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")

    revisit, size = F.col("refers_to").isNotNull(), F.octet_length("html")
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))),
        line("WARC-Target-URI", F.col("url")), line("WARC-Date", F.col("time")), line("URL-Key", F.col("key")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1-hex:"), F.col("digest"))), line("Payload-Length", size),
        line("Content-Length", F.when(revisit, 0).otherwise(size)), F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("html")))
    (linked.withColumn("key", url_key(F.col("url"))).sortWithinPartitions("key", "time", "page_id")
     .select(record.alias("value")).write.option("maxRecordsPerFile", most_records)
     .text(folder, compression="gzip", lineSep=RECORD_END))


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and content of every record of an unzipped archive."""
    at = 0
    while at < len(archive):
        body = archive.index(b"\r\n\r\n", at) + 4
        lines = archive[at:body - 4].decode().split("\r\n")
        headers = dict(x.split(": ", 1) for x in lines[1:])
        end = body + int(headers["Content-Length"])
        yield at, headers, archive[body:end]
        at = end + len(RECORD_END)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """An index entry for every record; payloads that do not match their digest raise an error."""

    def page(urn: str | None) -> int | None:
        return int(urn[10:-1]) if urn and urn[10:-1] else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows = []
                for offset, head, payload in records(gzip.decompress(content.as_py())):
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1-hex:")
                    if head["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record at {offset} of {path}")
                    rows.append((head["URL-Key"], head["WARC-Date"], page(head["WARC-Record-ID"]), int(head["Payload-Length"]),
                                 base64.b32encode(bytes.fromhex(digest)).decode(), head["WARC-Type"],
                                 page(head.get("WARC-Refers-To")), path.as_py(), offset))
                yield pa.RecordBatch.from_pylist([dict(zip(ENTRY.names, r)) for r in rows], ENTRY)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInArrow(read, ENTRY_SQL)


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each item costs one comparison per level of the tree.

    Node ``i`` has the children ``2i`` and ``2i + 1`` and holds the loser of their match; the leaves are the
    runs. After the winner is taken, its run's next item plays only against the losers on its way up.
    """
    sources, n = [iter(r) for r in runs], len(runs)
    heads = [next(s, None) for s in sources]

    def wins(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a] <= heads[b])

    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    best = winners[1] if n > 1 else 0
    while n and heads[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        node = (best + n) // 2
        while node:
            if not wins(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


def merge_index(entries: DataFrame) -> DataFrame:
    """All entries, ordered by URL key, time and page across the whole result."""
    order = ["url_key", "captured_at", "page_id"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), ENTRY)  # one range of keys
        runs: dict[str, list[tuple]] = {}
        columns = [table.column(c).to_pylist() for c in ("archive", *order)]
        for row, (archive, key, time, page_id) in enumerate(zip(*columns)):
            runs.setdefault(archive, []).append((key, time, page_id is not None, page_id or 0, row))
        merged = [item[-1] for item in merge_runs(list(runs.values()))]
        yield from table.take(pa.array(merged, pa.int64())).to_batches()

    ranges = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = entries.repartitionByRange(ranges, *order).sortWithinPartitions("archive", *order)
    return dealt.mapInArrow(merge, ENTRY_SQL)


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared folder and return the merged index of the archives."""
    archives = work_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    return merge_index(read_archives(spark, archives))
