"""Resolve the WARC revisit records that a crawler writes when a server responds with "304 Not Modified"."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitscope.llm.warc import canonical_url
from hitscope.operators.joins import skew_aware_join, bloom_prefilter
from hitscope.operators.materialize import in_workspace, materialize
from hitscope.operators.slices import with_previous_non_null

# Headers that a 304 must not change (RFC 9111, sections 3.1 and 3.2): those that describe the stored payload, and
# hop-by-hop headers.
_PROTECTED_HEADERS = """content-encoding content-length content-md5 content-range content-type connection keep-alive
    proxy-authenticate proxy-authentication-info proxy-authorization proxy-connection te trailer transfer-encoding
    upgrade""".split()


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each not-modified revisit to the payload of the latest earlier full response for its canonical URL.

    ``records`` has the schema of ``parse_records``. A full response has status 200 and is not truncated. The result
    has ``record_id``, ``url``, ``warc_date``, ``outcome``, and that response's ``original_id`` and ``original_date``.
    Rows that are ``resolved`` also get its ``payload`` and ``headers``, updated with the revisit's permitted headers.

    ETags are compared if both records have one, and Last-Modified dates otherwise; the outcome is ``mismatch`` if they
    differ. With no validator in common it is ``unverified``, unless neither record has any. It is ``no_original`` if
    no response is strictly earlier, or if the URL or date is missing. Ties on date go to the response with the highest
    id. Records with a null id are dropped and the rest are deduplicated by id. Empty input returns an empty result.

    The as-of join runs over evenly sized slices of all records, so it tolerates any URL skew, and it excludes
    payloads. Only the payloads that a revisit needs are shuffled.
    """
    matched = _match_revisits_to_responses(records)
    revisit_counts = (
        matched.filter("source_id is not null")
        .groupBy("source_id")
        .agg(F.count("*").alias("revisits"))
    )
    revisit_counts = materialize(revisit_counts)
    payloads = records.filter(_is_full_response()).select(
        F.col("record_id").alias("source_id"), "payload"
    )
    payloads = (
        bloom_prefilter(payloads, revisit_counts, ["source_id"])
        .groupBy("source_id")
        .agg(F.max("payload").alias("payload"))
    )
    resolved = skew_aware_join(
        matched, payloads, ["source_id"], "revisits", sizes=revisit_counts
    )
    all_revisits = matched.filter("source_id is null").unionByName(
        resolved, allowMissingColumns=True
    )
    return all_revisits.drop("source_id")


@in_workspace
def _match_revisits_to_responses(records: DataFrame) -> DataFrame:
    """Return each revisit with its outcome and, if resolved, the ``source_id`` of its payload."""
    not_modified = F.coalesce(
        F.col("profile").rlike("/server-not-modified>?$"), F.col("status") == 304
    )
    is_revisit = (F.col("warc_type") == "revisit") & not_modified
    capture = F.struct(
        canonical_url(F.col("target_uri")).alias("url"),
        "warc_date",
        (F.col("warc_type") == "response").alias("is_response"),
        F.coalesce("headers", F.array()).alias("headers"),
    )
    captures = records.filter(
        F.col("record_id").isNotNull() & (is_revisit | _is_full_response())
    )
    captures = (
        captures.groupBy("record_id")
        .agg(F.max(capture).alias("capture"))
        .select("record_id", "capture.*")
    )

    is_candidate = F.col("is_response") & F.col("warc_date").isNotNull()
    response = F.when(
        is_candidate, F.struct("url", "record_id", "warc_date", "headers")
    )
    ordered = with_previous_non_null(
        captures, ["url", "warc_date", "is_response", "record_id"], response, "original"
    )
    original = F.col("original")
    revisits = ordered.filter("not is_response").withColumn(
        "original", F.when(original.url == F.col("url"), original)
    )
    revisits = revisits.withColumn(
        "outcome", _revisit_outcome(original, F.col("headers"))
    )
    is_resolved = F.col("outcome") == "resolved"
    return revisits.select(
        "record_id",
        "url",
        "warc_date",
        "outcome",
        original.record_id.alias("original_id"),
        original.warc_date.alias("original_date"),
        F.when(is_resolved, _merge_headers(original.headers, F.col("headers"))).alias(
            "headers"
        ),
        F.when(is_resolved, original.record_id).alias("source_id"),
    )


def header_value(headers: Column, name: str) -> Column:
    """Return a header's values joined by commas, or null if it is missing or empty. ``name`` must be lowercase."""
    values = F.filter(headers, lambda header: F.lower(header["name"]) == name).getField(
        "value"
    )
    return F.nullif(F.array_join(values, ", "), F.lit(""))


def _is_full_response() -> Column:
    return (
        (F.col("warc_type") == "response")
        & (F.col("status") == 200)
        & ~F.col("truncated").eqNullSafe(True)
    )


def _revisit_outcome(original: Column, revisit_headers: Column) -> Column:
    header_lists = (original.headers, revisit_headers)
    stored_etag, revisit_etag = (
        F.regexp_replace(header_value(headers, "etag"), "^W/", "")
        for headers in header_lists
    )
    stored_date, revisit_date = (
        header_value(headers, "last-modified") for headers in header_lists
    )
    no_validators = F.when(
        F.coalesce(stored_etag, revisit_etag, stored_date, revisit_date).isNull(), True
    )
    validators_match = F.coalesce(
        stored_etag == revisit_etag, stored_date == revisit_date, no_validators
    )
    outcome = (
        F.when(validators_match, "resolved")
        .when(~validators_match, "mismatch")
        .otherwise("unverified")
    )
    return F.when(original.isNull(), "no_original").otherwise(outcome)


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Upsert the revisit's headers into the stored headers by name, skipping protected and hop-by-hop headers."""
    hop_by_hop_names = F.split(
        F.lower(F.coalesce(header_value(revisit_headers, "connection"), F.lit(""))),
        r"\s*,\s*",
    )

    def is_updatable(header: Column) -> Column:
        name = F.lower(header["name"])
        return ~name.isin(_PROTECTED_HEADERS) & ~F.array_contains(
            hop_by_hop_names, name
        )

    def is_updated(header: Column) -> Column:
        name = F.lower(header["name"])
        return is_updatable(header) & F.exists(
            revisit_headers,
            lambda new_header: F.lower(new_header["name"]).eqNullSafe(name),
        )

    return F.concat(
        F.filter(stored_headers, lambda header: ~is_updated(header)),
        F.filter(revisit_headers, is_updatable),
    )
