"""Writing web pages to WARC archives, and reading them back as globally ordered capture histories.

Pages with equal payloads are stored once: the page with the largest id is the response, the
others are revisits that refer to it. Every archive file is a run of captures sorted by URL key
and time. Reading them back is an external merge: Spark routes each run's captures to ranges of
the key order, and each range merges the runs it receives with a loser tree.

A null payload counts as empty; a null URL sorts first. Rows that repeat both page id and payload
of a response are responses too.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.session import new_run_dir

END = "\r\n\r\n"
PAGES_PER_FILE = 1_000
CAPTURE = "page_id long, url string, captured_at string, record_type string, digest string, refers_to long, bytes long"
ORDER = ("url_key", "captured_at", "page_id")


def sha1_base32(payload: Column) -> Column:
    """Base32 text of the SHA-1 digest: eight groups of 20 bits, written in that alphabet."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """Sort key of a URL: the host from its last part to its first, then path and query."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:www\.)?([^/:?#]*)", 1))
    rest = F.regexp_replace(url, r"^[A-Za-z][\w+.-]*://[^/?#]*|#.*$", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least_bytes: int = 0, captured_at: Column | None = None) -> None:
    """Write one WARC record per page, as gzip files of at most ``PAGES_PER_FILE`` records.

    Payloads of fewer than ``least_bytes`` bytes are never stored as revisits. Without
    ``captured_at`` all pages carry the time of writing.
    """
    when = F.date_format(captured_at if captured_at is not None else F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"), when.alias("at"),
        F.coalesce(F.col(payload_column).cast("string"), F.lit("")).alias("payload"),
    ).withColumn("digest", sha1_base32(F.encode("payload", "UTF-8")))
    kept = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.max("id").alias("first")))
    rows = rows.join(kept, "digest", "left")
    revisit = F.coalesce(F.col("id") != F.col("first"), F.lit(False)) & (F.octet_length("payload") >= least_bytes)

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END),
                     F.when(revisit, "").otherwise(F.col("payload")))
    page = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    record = F.concat(F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", page(F.col("id"))), header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        header("WARC-Date", F.col("at")), header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, header("WARC-Refers-To", page(F.col("first")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        header("Content-Length", F.octet_length(block).cast("string"))), F.lit(END), block)
    (rows.sortWithinPartitions(url_key(F.col("url")), "at", "id").select(record.alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", PAGES_PER_FILE).text(folder))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each WARC record of a stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        yield headers, block


def _page(urn: str | None) -> int | None:
    return int(urn[len("<urn:page:"):-1]) if urn else None


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The captures of whole archive files, in file order; damaged payloads raise."""
    names = ["page_id", "url", "captured_at", "record_type", "digest", "refers_to", "bytes"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for headers, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                digest = headers["warc-payload-digest"].removeprefix("sha1:")
                size = None
                if headers["warc-type"] == "response":
                    payload = block.partition(END.encode())[2]
                    size = len(payload)
                    if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged payload of record {headers.get('warc-record-id')}")
                rows.append((_page(headers.get("warc-record-id")), headers.get("warc-target-uri"), headers["warc-date"],
                             headers["warc-type"], digest, _page(headers.get("warc-refers-to")), size))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path from a leaf to the root."""
    size = max(1, len(runs))
    heads = [iter(run) for run in runs]
    current = [next(h, None) for h in heads]

    def loses(a: int, b: int) -> bool:
        """Whether run a's next item comes after run b's; ended runs lose to all."""
        if current[a] is None or current[b] is None:
            return current[a] is None
        return (current[a], a) > (current[b], b)

    # losers[1:] are inner nodes; leaf k stands at node size + k.
    losers, winners = [0] * size, [0] * size + list(range(len(runs)))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if loses(a, b) else (a, b)
    winner = winners[1] if len(runs) > 1 else 0
    while runs and current[winner] is not None:
        yield current[winner]
        current[winner] = next(heads[winner], None)
        node = (size + winner) // 2
        while node:
            if loses(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted stretches in which one range's captures arrive."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    keys = list(zip(*[[(v is not None, v) for v in table.column(c).to_pylist()] for c in ORDER], range(table.num_rows)))
    runs: list[list[tuple]] = []
    for key in keys:
        if not runs or key < runs[-1][-1]:
            runs.append([])
        runs[-1].append(key)
    yield from table.take(pa.array([key[-1] for key in merge_runs(runs)], pa.int64())).combine_chunks().to_batches()


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of the archives in ``folder``, in the order of URL key, time and page id.

    Rows (page_id, url, captured_at, record_type, digest, refers_to, bytes, url_key); ``bytes``
    is the size of the full payload, for revisits that of the response they refer to.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    found = files.mapInArrow(_captures, CAPTURE)
    sizes = found.where("record_type = 'response'").groupBy("digest").agg(F.max("bytes").alias("full"))
    keyed = (found.join(sizes, "digest", "left").withColumn("bytes", F.coalesce("bytes", "full")).drop("full")
             .withColumn("url_key", url_key(F.col("url"))))
    ranged = keyed.repartitionByRange(*[F.col(c).asc_nulls_first() for c in ORDER])
    return ranged.mapInArrow(_merge, ranged.schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and return what the archives hold of each."""
    folder = f"{new_run_dir(spark, 'archives')}/warc"
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return capture_history(spark, folder).select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", "refers_to", "url_key", "captured_at")
