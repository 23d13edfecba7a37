"""A content-addressed archive of WARC records (ISO 28500).

A record consists of ``header`` bytes, ``payload`` bytes and two CRLFs. The header is everything
before the payload, including any HTTP headers. An archive is a folder with two Parquet tables:
``payloads`` stores deduplicated payloads keyed by SHA-256, and ``records`` stores each header
verbatim with its payload's address. Joining them reconstructs the original records byte for byte.

:mod:`daymark.llm.warc_files` converts between records and standard ``.warc.gz`` files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.llm import frames
from daymark.operators.distribution import join_salted

RECORD_END = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAYLOAD_SCHEMA = "address binary, uses long, payload binary"
_RECORD_SCHEMA = "address binary, header binary, inline boolean"
_USES_PER_PART = 256
_MAX_PARTS = 4096


def build_page_records(
    pages: DataFrame,
    fetched_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Build a record dated ``fetched_at`` for each row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records. Smaller payloads and rows
    without an id always become responses. A null html becomes an empty payload, a null url becomes
    ``about:blank``, and line breaks in a url are percent-encoded. Duplicate rows produce duplicate
    records, and other columns are ignored.

    Returns ``header``, the full ``payload``, and ``inline`` (whether the record embeds the payload).
    """
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    candidates = df.filter(F.length("payload") >= min_revisit_bytes).dropna(
        subset="page_id"
    )
    candidates = frames.settle(
        candidates.select("page_id", "url", _payload_digest().alias("address"))
    )
    originals = candidates.groupBy("address").agg(
        F.max(F.struct("page_id", "url")).alias("original")
    )
    revisits = join_salted(candidates, originals, ["address"], salt_by="page_id")
    revisits = revisits.filter("page_id < original.page_id").select(
        "page_id", "address", "original"
    )
    # Headers need only payload metadata, and with unique join keys, selecting payloads needs no join.
    # Callers that read them separately, like ``store``, thus never shuffle payloads for this join.
    join_key = ["page_id", "address"]
    revisits = (
        frames.settle(revisits)
        .groupBy(*join_key)
        .agg(F.first("original").alias("original"))
    )
    metadata = {
        "address": _payload_digest(),
        "size": F.length("payload"),
        "sha1": F.sha1("payload"),
    }
    df = df.withColumns(metadata).join(revisits, join_key, "left")
    inline = F.col("original").isNull()
    return df.select(
        _build_header(fetched_at, inline).alias("header"),
        "payload",
        inline.alias("inline"),
    )


def _payload_digest() -> Column:
    return F.unhex(F.sha2("payload", 256))


def _build_header(fetched_at: str, inline: Column) -> Column:
    def sanitize_uri(url: str) -> Column:
        text = F.coalesce(url, F.lit("about:blank"))
        return F.replace(
            F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        )

    def build_record_id(page_id: str, url: str) -> Column:
        digest = F.md5(
            F.concat_ws(" ", page_id, url, F.hex("address"), F.lit(fetched_at))
        )
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    size = F.col("size")
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_header = F.concat(F.lit(http_prefix), size, F.lit("\r\n\r\n"))
    fields = {
        "WARC-Type": F.when(inline, "response").otherwise("revisit"),
        "WARC-Record-ID": build_record_id("page_id", "url"),
        "WARC-Date": F.lit(fetched_at),
        "WARC-Target-URI": sanitize_uri("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(~inline, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            ~inline, build_record_id("original.page_id", "original.url")
        ),
        "WARC-Refers-To-Target-URI": F.when(~inline, sanitize_uri("original.url")),
        "WARC-Refers-To-Date": F.when(~inline, fetched_at),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.col("original.page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(inline, size).otherwise(0),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header).cast(
        "binary"
    )


def store(records: DataFrame, folder: str) -> None:
    """Write records with ``header``, ``payload`` and ``inline`` columns to a new archive.

    Null payloads are stored as empty. The records table is written last and marks completion.
    """
    payload = F.coalesce("payload", F.lit(b"")).alias("payload")
    df = records.select("header", "inline", payload).withColumn(
        "address", _payload_digest()
    )
    unique_payloads = df.groupBy("address").agg(
        F.count("*").alias("uses"), F.first("payload").alias("payload")
    )
    frames.write_table(unique_payloads, f"{folder}/payloads")
    frames.write_table(df.select("address", "header", "inline"), f"{folder}/records")


def load(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive as ``header``, full ``payload``, ``inline`` and the byte-exact ``record``.

    Each payload is verified against its SHA-256 address. A corrupt or missing one fails the job.
    """
    payloads = spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{folder}/payloads")
    records = spark.read.schema(_RECORD_SCHEMA).parquet(f"{folder}/records")
    # Salt the join for heavily referenced payloads, replicating the payload once per salt value.
    num_salts = F.least(F.ceil(F.col("uses") / _USES_PER_PART), F.lit(_MAX_PARTS))
    hot_keys = payloads.filter(F.col("uses") > _USES_PER_PART).select(
        "address", num_salts.alias("parts")
    )
    records = join_salted(records, hot_keys, ["address"], salt_by="header", how="left")
    records = records.withColumn(
        "part", F.pmod(F.crc32("header"), F.coalesce("parts", F.lit(1)))
    )
    verified_payload = F.when(_payload_digest() == F.col("address"), F.col("payload"))
    salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = payloads.withColumn("payload", verified_payload).withColumn(
        "part", salts
    )
    payload_error = F.raise_error(
        F.concat(F.lit("payload damaged or missing: "), F.lower(F.hex("address")))
    )
    joined = records.join(replicated, ["address", "part"], "left")
    restored = joined.select(
        "header", F.coalesce("payload", payload_error).alias("payload"), "inline"
    )
    return restored.withColumn("record", serialize_record())


def serialize_record() -> Column:
    """Serialize a record to its bytes in a WARC file."""
    body = F.when(F.col("inline"), F.col("payload"))
    return F.concat("header", F.coalesce(body, F.lit(b"")), F.lit(RECORD_END))


def extract_field(header: Column, name: str) -> Column:
    """Extract a WARC field from a header or record, or null if absent. Ignores HTTP headers."""
    fields = F.substring_index(header.cast("string"), "\r\n\r\n", 1)
    return F.nullif(
        F.regexp_extract(fields, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), F.lit("")
    )
