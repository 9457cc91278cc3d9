"""WARC (ISO 28500) record parsing and URL canonicalization using DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANK_LINE = "\r\n\r\n"
_URL = r"(?s)^[\s<]*([A-Za-z][A-Za-z0-9+.-]*://[^/?#>\s]*)([^?#>]*)(?:\?([^#>]*))?"
# Query parameters used only for visitor tracking.
_TRACKING_PARAMETER = r"(?i)^(utm_\w+|gclid|fbclid)(=|$)"


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the binary column ``record``, which holds one uncompressed WARC record per row.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile`` and ``truncated``, plus the embedded
    HTTP message's ``status``, ``headers`` (an array of ``name`` and ``value``) and ``payload``. Fields missing from a
    null or malformed record are null. A block shorter than its Content-Length is flagged as truncated.
    """

    def extract_head(message_col: str) -> Column:
        return F.substring_index(F.col(message_col).cast("string"), _BLANK_LINE, 1)

    def get_body_start(head_col: str) -> Column:
        return F.octet_length(head_col) + len(_BLANK_LINE) + 1

    def extract_field(name: str) -> Column:
        return F.nullif(
            F.trim(F.regexp_extract("warc_head", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)),
            F.lit(""),
        )

    def parse_header(line: Column) -> Column:
        parts = F.split(line, r"[ \t]*:[ \t]*", 2)
        return F.struct(parts[0].alias("name"), F.rtrim(parts[1]).alias("value"))

    records = raw_df.select("record", extract_head("record").alias("warc_head"))
    records = records.withColumn(
        "length", extract_field("Content-Length").try_cast("int")
    )
    records = records.withColumn(
        "block", F.substr("record", get_body_start("warc_head"), "length")
    )
    records = records.withColumn("http_head", extract_head("block"))
    unfolded = F.regexp_replace("http_head", r"\r\n[ \t]+", " ")
    parsed = F.struct(
        extract_field("WARC-Record-ID").alias("record_id"),
        F.lower(extract_field("WARC-Type")).alias("warc_type"),
        extract_field("WARC-Target-URI").alias("target_uri"),
        extract_field("WARC-Date").try_cast("timestamp").alias("warc_date"),
        extract_field("WARC-Profile").alias("profile"),
        (
            extract_field("WARC-Truncated").isNotNull()
            | (F.octet_length("block") < F.col("length"))
        ).alias("truncated"),
        F.regexp_extract("http_head", r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.transform(
            F.regexp_extract_all(unfolded, F.lit(r"\n([^\s:]+[ \t]*:[^\r\n]*)")),
            parse_header,
        ).alias("headers"),
        F.substr("block", get_body_start("http_head")).alias("payload"),
    )
    # The generator blocks predicate pushdown, which would re-parse the record for each filter condition.
    return records.select(F.inline(F.array(parsed)))


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    The scheme and host are lowercased, and default ports and trailing dots are removed. An empty path becomes ``/``.
    Unreserved characters are percent-decoded, and other escapes are uppercased. Query parameters are sorted, and
    tracking parameters and the fragment are removed.
    """
    origin, path, query = (
        F.regexp_extract(F.rtrim(url), _URL, group) for group in (1, 2, 3)
    )
    origin = F.regexp_replace(
        F.lower(F.nullif(origin, F.lit(""))), r"^(http:.*):80$|^(https:.*):443$", "$1$2"
    )
    parameters = F.split(_normalise_percent_encoding(query), "&")
    parameters = F.filter(
        parameters, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER)
    )
    return F.concat(
        F.regexp_replace(origin, r"\.(?=(:\d+)?$)", ""),
        F.regexp_replace(_normalise_percent_encoding(path), r"^\z", "/"),
        F.regexp_replace(
            F.array_join(F.sort_array(parameters), "&"), r"(?s)^(?=.)", "?"
        ),
    )


def _normalise_percent_encoding(text: Column) -> Column:
    def normalise_escape(part: Column) -> Column:
        hex_code = F.substring(part, 2, 2)
        suffix = F.substr(part, F.lit(4))
        is_unreserved = part.rlike(r"(?i)^%(2[DE]|3\d|[46][1-9A-F]|[57][\dA]|5F|7E)")
        return (
            F.when(is_unreserved, F.concat(F.unhex(hex_code).cast("string"), suffix))
            .when(
                part.rlike(r"^%\p{XDigit}{2}"),
                F.concat(F.lit("%"), F.upper(hex_code), suffix),
            )
            .otherwise(part)
        )

    return F.array_join(F.transform(F.split(text, "(?=%)"), normalise_escape), "")
