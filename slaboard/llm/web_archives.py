"""Web archives (WARC): writing pages as records, and reading archives of any size in parallel.

A reader that starts in the middle of a file can only look for the words that begin a record, and
a page may contain the same words. So tasks first list every place that may begin a record, with
the offset where its stated length ends. Following these links from the start of the file, in
doubling steps, keeps the true records; all else is part of a record's payload.

All steps are built-in Spark functions: archives are text files whose lines end where records do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slaboard.session import materialize, run_dir
from slaboard.sources.tables import read_table

MAGIC = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
LEAST_SHARED = 1_000  # bytes from which equal payloads are stored once
RECORDS_A_FILE = 20_000


def plan_records(pages: DataFrame, folder: str, least_shared: int = LEAST_SHARED) -> DataFrame:
    """``pages`` (page_id, url, html) with digest, size and ``refers_to``: of pages with equal
    payloads of at least ``least_shared`` bytes, all but the one with the largest id refer to
    that one. Null html is an empty payload. The few pages that refer to others are written to
    ``folder`` first: Spark then knows the table's size, and moves the payloads only if it is large."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"))
    digests = pages.select("page_id", F.sha1(F.col("payload").cast("binary")).alias("digest"), F.octet_length("payload").alias("size")).where(F.col("size") >= least_shared)
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    shared = digests.join(kept, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()
    return pages.join(materialize(shared, f"{folder}/shared"), "page_id", "left")


def write_archives(records: DataFrame, path: str, records_a_file: int = RECORDS_A_FILE) -> None:
    """Write what :func:`plan_records` gives as archives in the folder ``path``: a response with
    its payload, or a revisit that names the response. Line ends in an address are dropped."""
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, "").otherwise(F.col("payload"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit(MAGIC),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        F.coalesce(field("WARC-Target-URI", F.regexp_replace("url", "[\r\n]", "")), F.lit("")),
        F.when(revisit, field("WARC-Refers-To", F.format_string("<urn:page:%d>", "refers_to"))).otherwise(""),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(F.col("payload").cast("binary")))),
        field("Payload-Length", F.octet_length("payload")),
        field("Content-Type", F.lit("text/html")),
        F.lit("Content-Length: "), F.octet_length(body), F.lit(BREAK), body,
    )
    records.select(record.alias("value")).write.option("lineSep", BREAK).option("maxRecordsPerFile", records_a_file).text(path)


def header(name: str) -> Column:
    """A header field of the record in ``head``; null if it has none. Only a line feed ends a line."""
    return F.nullif(F.regexp_extract("head", rf"(?imd)^{name}:[ \t]*(.*?)\r?$", 1), F.lit(""))


def pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every occurrence of the magic words: the file, the part of it that one
    task reads, the piece's turn in that part, and its text."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("turn"), "value",
    )


def candidates(lines: DataFrame) -> DataFrame:
    """For every place that may begin a record: its offset, where its successor would begin, its
    header fields, and the digest of its payload if that ends before the next such place. Offsets
    are running sums of lengths, first within each part of a file, then over the parts."""
    head = F.substring_index("value", BREAK, 1)
    found = lines.select(
        "file", "part", "turn", head.alias("head"), F.octet_length("value").alias("length"), F.octet_length(head).alias("head_length"),
        F.col("value").cast("binary").alias("bytes"),
    ).select(
        "file", "part", "turn", "length", "head_length", header("Content-Length").try_cast("long").alias("stated"),
        header("WARC-Type").alias("type"), header("WARC-Record-ID").alias("id"), header("WARC-Refers-To").alias("refers_to"),
        header("WARC-Payload-Digest").alias("digest"), header("Payload-Length").try_cast("long").alias("payload_length"), "bytes",
    )
    whole = F.col("length") == F.col("head_length") + F.col("stated") + 2 * len(BREAK)
    found = found.withColumn("read_digest", F.when(whole, F.sha1(F.substring("bytes", F.col("head_length") + len(BREAK) + 1, F.col("stated"))))).drop("bytes")
    here = Window.partitionBy("file", "part").orderBy("turn")
    step = F.col("length") + len(MAGIC)
    found = found.withColumn("within", F.sum(step).over(here) - step)
    parts = found.groupBy("file", "part").agg(F.sum(step).alias("size"))
    before = F.sum("size").over(Window.partitionBy("file").orderBy("part")) - F.col("size")
    at = F.col("before") + F.col("within") - len(MAGIC)
    return (
        found.join(parts.select("file", "part", before.alias("before")), ["file", "part"]).withColumn("at", at).where("at >= 0")
        .withColumn("next", F.col("at") + len(MAGIC) + F.col("head_length") + F.col("stated") + 2 * len(BREAK))
        .drop("within", "before")
    )


def reachable(links: DataFrame, folder: str) -> DataFrame:
    """The (file, at) that can be reached from offset 0 by ``next``. Each round doubles the steps
    that a link takes, so a file of a million records needs twenty rounds."""
    jumps = links.where("next IS NOT NULL").select("file", "at", "next")
    reached = links.where("at = 0").select("file", "at")
    for turn in range(64):
        step = jumps.alias("a")
        landed = reached.join(step, ["file", "at"]).select("file", F.col("next").alias("at")).join(links.select("file", "at"), ["file", "at"], "left_semi")
        new = materialize(landed, f"{folder}/reached-{turn}")
        if new.isEmpty():
            return reached
        reached = reached.union(new)
        jumps = materialize(
            step.join(jumps.alias("b"), (F.col("a.file") == F.col("b.file")) & (F.col("a.next") == F.col("b.at"))).select("a.file", "a.at", "b.next"),
            f"{folder}/jumps-{turn}",
        )
    raise ValueError("an archive's links do not end")


def read_archives(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """The records of the archives in ``path``: file, at, type, id, refers_to, digest and payload
    length as stated, and ``read_digest``, the SHA-1 of the payload as read. ``folder`` is a new
    folder for intermediate tables. A record cut off at the end of a file has no read digest."""
    lines = pieces(spark, path)
    found = materialize(candidates(lines), f"{folder}/candidates")
    true = reachable(found, folder).withColumn("is_record", F.lit(True))
    # Every place belongs to the last true record before it; a window holds some numbers of a file.
    so_far = Window.partitionBy("file").orderBy("at")
    found = materialize(
        found.join(true, ["file", "at"], "left").withColumn("record", F.last(F.when(F.col("is_record"), F.col("at")), ignorenulls=True).over(so_far)),
        f"{folder}/marked",
    )
    records = found.where("is_record")
    # Payloads that contain the magic words were cut: put the pieces of these records together.
    cut = records.where("read_digest IS NULL AND stated IS NOT NULL").select("file", "record", F.col("head_length").alias("skip"), F.col("stated").alias("size"))
    spans = materialize(found.join(cut, ["file", "record"]).select("file", "part", "turn", "record", "at", "skip", "size"), f"{folder}/spans")
    joined = F.concat_ws(MAGIC, F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x.value))
    end = F.col("skip") + len(BREAK) + F.col("size")
    mended = (
        lines.join(spans, ["file", "part", "turn"]).groupBy("file", F.col("record").alias("at"), "skip", "size")
        .agg(joined.cast("binary").alias("bytes")).where(F.octet_length("bytes") >= end)
        .select("file", "at", F.sha1(F.substring("bytes", F.col("skip") + len(BREAK) + 1, F.col("size"))).alias("mended_digest"))
    )
    return records.join(mended, ["file", "at"], "left").select(
        "file", "at", "type", "id", "refers_to", "digest", "payload_length", F.coalesce("read_digest", "mended_digest").alias("read_digest")
    )


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and read the archives back: what each page's record says, with the
    digest of the payload as read; a revisit has the digest of the response it names."""
    folder = run_dir(spark, "web_archives")
    write_archives(plan_records(read_table(spark, root, "pages"), folder), f"{folder}/archives")
    number = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return read_archives(spark, f"{folder}/archives", folder).select(
        number("id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.when(F.col("type") == "revisit", F.regexp_replace("digest", "^sha1:", "")).otherwise(F.col("read_digest")).alias("payload_digest"),
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"),
    )
