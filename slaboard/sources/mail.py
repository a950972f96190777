"""Mailbox listing pages as typed messages.

``mail_pages.body`` holds one listing response as JSON text: ``{"value": [message, ...]}``. The
body is parsed with a declared schema (no inference pass), the ``value`` array is exploded with
its ordinal, and nested sender and attachment records stay typed. A message listed on several
pages repeats with identical content; :func:`messages` keeps it once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slaboard import config
from slaboard.functions.text import ends_with_any, lower_contains

ATTACHMENT_JSON = T.StructType([
    T.StructField("@odata.type", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("contentType", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("contentBytes", T.StringType()),
    T.StructField("@microsoft.graph.downloadUrl", T.StringType()),
])

MESSAGE_JSON = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("receivedDateTime", T.StringType()),
    T.StructField("hasAttachments", T.BooleanType()),
    T.StructField("subject", T.StringType()),
    T.StructField("from", T.StructType([
        T.StructField("emailAddress", T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("address", T.StringType()),
        ])),
    ])),
    T.StructField("attachments", T.ArrayType(ATTACHMENT_JSON)),
])

PAGE_JSON = T.StructType([
    T.StructField("value", T.ArrayType(MESSAGE_JSON)),
    T.StructField("@odata.nextLink", T.StringType()),
])

ATTACHMENT_TYPE = "struct<kind:string,id:string,name:string,content_type:string,size:bigint,body:string,url:string>"


def parse_instant(text: Column) -> Column:
    """ISO-8601 UTC text (``...Z``, up to 7 fraction digits) as a timestamp, microseconds kept."""
    return text.try_cast("timestamp")


# Attachment bodies are JSON texts of any length; the parser's own limit would drop their page.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


def valid_page() -> Column:
    """True when the page body is well-formed JSON."""
    broken = F.from_json("body", "broken string", {**ANY_LENGTH, "columnNameOfCorruptRecord": "broken"})["broken"]
    return F.col("body").isNotNull() & (F.trim("body") != "") & broken.isNull()


def message_scan(pages: DataFrame) -> DataFrame:
    """One row per listed message (a message on two pages gives two rows), in listing order
    (``ordinal``), with sender and attachment records typed. Missing subject or sender fields
    read as ''; absent attachments as an empty list; other text verbatim."""
    parsed = pages.select("page_id", "mailbox", F.from_json("body", PAGE_JSON, ANY_LENGTH).alias("_p"))
    exploded = parsed.select("page_id", "mailbox", F.posexplode("_p.value").alias("ordinal", "m"))
    attachments = F.transform(
        F.coalesce(F.col("m.attachments"), F.array().cast(T.ArrayType(ATTACHMENT_JSON))),
        lambda a: F.struct(
            a["@odata.type"].alias("kind"),
            a["id"].alias("id"),
            a["name"].alias("name"),
            a["contentType"].alias("content_type"),
            a["size"].alias("size"),
            a["contentBytes"].alias("body"),
            a["@microsoft.graph.downloadUrl"].alias("url"),
        ),
    )
    return exploded.select(
        "page_id",
        F.col("ordinal").cast("int").alias("ordinal"),
        "mailbox",
        F.col("m.id").alias("message_id"),
        parse_instant(F.col("m.receivedDateTime")).alias("received_at"),
        F.col("m.hasAttachments").alias("has_attachments"),
        F.coalesce(F.col("m.subject"), F.lit("")).alias("subject"),
        F.coalesce(F.col("m.from.emailAddress.address"), F.lit("")).alias("sender"),
        F.coalesce(F.col("m.from.emailAddress.name"), F.lit("")).alias("sender_name"),
        attachments.alias("attachments"),
    )


def messages(pages: DataFrame, bodies: bool = True) -> DataFrame:
    """Listed messages once per id (repeats across pages are identical copies). Removing repeats shuffles
    whole messages: without ``bodies``, only the first character of each attachment's body is kept, which
    still tells that there is one."""
    listed = message_scan(pages).drop("page_id", "ordinal")
    if not bodies:
        listed = listed.withColumn("attachments", F.transform("attachments", lambda a: a.withField("body", F.left(a["body"], F.lit(1)))))
    return listed.dropDuplicates(["message_id"])


def attachment_bodies(pages: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bodies of the ``wanted`` attachments (``message_id``, ``attachment_id``), each once."""
    keys = ["message_id", "attachment_id"]
    listed = indexed_attachments(message_scan(pages).select("message_id", "attachments")).select(
        "message_id", F.col("att.id").alias("attachment_id"), F.col("att.body").alias("body")
    )
    return listed.join(wanted.select(*keys), keys, "left_semi").dropDuplicates(keys)


def is_spreadsheet(att: Column) -> Column:
    """A file attachment whose name ends in .xlsx or .xls, ignoring case."""
    return F.coalesce(att["kind"] == F.lit(config.FILE_ATTACHMENT), F.lit(False)) & ends_with_any(
        att["name"], config.SPREADSHEET_SUFFIXES
    )


def has_body(att: Column) -> Column:
    return F.coalesce(F.length(att["body"]) > 0, F.lit(False))


def is_export_mail(keyword: str = config.EXPORT_KEYWORD, sender: str = config.EXPORT_SENDER) -> Column:
    """Subject contains the keyword and the sender address equals the export sender, both
    ignoring case; null subject or sender reads as '' and never matches."""
    return lower_contains(F.col("subject"), keyword) & (F.lower(F.col("sender")) == F.lit(sender.lower()))


def first_spreadsheet(attachments: Column) -> Column:
    """The first spreadsheet attachment in list order, or null."""
    return F.get(F.filter(attachments, is_spreadsheet), 0)


def indexed_attachments(df: DataFrame) -> DataFrame:
    """One row per attachment with its 0-based place in the message's attachment list."""
    return df.select("*", F.posexplode("attachments").alias("ordinal_", "att")).withColumn(
        "ordinal_", F.col("ordinal_").cast("int")
    )
