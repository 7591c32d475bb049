"""Resolve "not modified" revisit records in a web archive to their original responses.

A crawler stores no payload for an HTTP 304. An as-of join finds the response that was current at
the time: captures are globally sorted by canonical URL and timestamp, and each revisit is matched
to the latest preceding full response. The sorted rows are range-partitioned regardless of URL
boundaries, so a single URL can span many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    lower,
    split,
    struct,
    transform,
    when,
)

from billwright.functions.conditions import all_of, any_of
from billwright.llm.rows import (
    field,
    with_row_key,
    unpack_rows,
    with_last_marked_position,
)
from billwright.llm.urls import canonical_url
from billwright.operators.numbering import assign_ids
from billwright.sources.scratch import materialize

# Headers that a 304 must not update (RFC 9111, 3.1 and 3.2): those that describe the stored
# payload, and hop-by-hop headers.
PROTECTED_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve the not-modified captures in `warc.parse_records` output, returning one row each.

    A not-modified capture has the server-not-modified profile or status 304. Its original is the
    latest strictly earlier, non-truncated 200 response for the same canonical URL, with ties broken
    by highest record id. `outcome` is the first of these that applies:

    - `no_original`: no original exists, or the capture has no URL or no date.
    - `other_original`: the capture's `refers_to_date` differs from the original's date.
    - `etag_mismatch`: both have ETags, and the capture's does not match the original's.
    - `last_modified_mismatch`: at least one has no ETag, and their Last-Modified values differ.
    - `unvalidated`: validators exist, but none is on both sides and `refers_to_date` is null.
    - `resolved`: the row gets the original's `status` and `payload`, and the original's `headers`
      updated with the capture's allowed headers.

    Adds `canonical_url`, `outcome`, `original_id` and `original_date`. Unresolved rows keep their
    status and headers and have a null payload. Duplicate revisits are each resolved, even without a
    record id, and payloads are not truncated. Other columns pass through unless an output column
    has the same name. Empty input returns an empty DataFrame.
    """
    records = with_row_key(records, "record_id", as_integer=False)
    status = field("status")
    record_type = field("record_type")
    is_full = all_of(
        [record_type == "response", status == 200, ~any_of([field("truncated")])]
    )
    is_not_modified = any_of(
        [status == 304, field("profile").endswith("server-not-modified")]
    )
    captures = records.filter(
        is_full | (record_type.isin("revisit", "response") & is_not_modified)
    ).select(
        "key",
        canonical_url(field("url")).alias("address"),
        field("date").alias("date"),
        is_full.alias("is_full"),
        col("row").withField("payload", lit(None).cast("binary")).alias("row"),
    )
    revisits = _with_originals(materialize(captures)).withColumn(
        "outcome", _revisit_outcome()
    )

    is_resolved = col("outcome") == "resolved"
    payloads = records.filter(record_type == "response").select("key", field("payload"))
    return unpack_rows(
        revisits.withColumn("source", when(is_resolved, col("original_key"))).join(
            payloads.toDF("source", "payload"), "source", "left"
        ),
        status=when(is_resolved, col("original.status")).otherwise(status),
        headers=when(is_resolved, _merged_headers()).otherwise(field("headers")),
        payload=col("payload"),
        canonical_url=col("address"),
        outcome=col("outcome"),
        original_id=col("original.record_id"),
        original_date=col("original.date"),
    )


def _with_originals(captures: DataFrame) -> DataFrame:
    """As-of join revisits to originals, adding `original_key` and `original` (null if unmatched)."""
    captures = captures.filter("NOT is_full OR date IS NOT NULL")
    numbered, max_position = assign_ids(
        captures, ["address", "date", "is_full", "key"], "place", 0
    )
    metadata = [
        field(name).alias(name) for name in ("record_id", "date", "status", "headers")
    ]
    originals = numbered.filter("is_full").select(
        "place", "address", "key", struct(*metadata)
    )
    originals = originals.toDF("latest", "address", "original_key", "original")
    return (
        with_last_marked_position(
            numbered, "place", max_position, col("is_full"), "latest"
        )
        .filter("NOT is_full")
        .join(originals, ["latest", "address"], "left")
    )


def _revisit_outcome() -> Column:
    """Build the `outcome` column by validating each revisit against its original.

    A strong ETag matches only the same strong ETag; a weak one matches either form
    (RFC 9111, 4.3.4).
    """
    new_headers = field("headers")
    old_headers = col("original.headers")
    new_etag = _first_header_value(new_headers, "etag")
    old_etag = _first_header_value(old_headers, "etag")
    new_mtime = _first_header_value(new_headers, "last-modified")
    old_mtime = _first_header_value(old_headers, "last-modified")
    etag_matches = (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag))
    date_matches = field("refers_to_date") == col("original.date")
    has_validator = coalesce(new_etag, old_etag, new_mtime, old_mtime).isNotNull()
    return (
        when(isnull("original_key"), "no_original")
        .when(~date_matches, "other_original")
        .when(~etag_matches, "etag_mismatch")
        .when(etag_matches | (new_mtime == old_mtime), "resolved")
        .when(new_mtime != old_mtime, "last_modified_mismatch")
        .when(date_matches | ~has_validator, "resolved")
        .otherwise("unvalidated")
    )


def _merged_headers() -> Column:
    """Append the capture's allowed headers to the original's, replacing any with the same name."""
    new_headers, old_headers = (
        coalesce(headers, array()) for headers in (field("headers"), "original.headers")
    )
    hop_by_hop_names = split(
        lower(array_join(_values(new_headers, "connection"), ",")), r"\s*,\s*"
    )
    updates = _drop_headers(
        new_headers, concat(lit(list(PROTECTED_HEADERS)), hop_by_hop_names)
    )

    def merge(allowed_headers: Column) -> Column:
        names = transform(allowed_headers, lambda header: lower(header["name"]))
        return concat(_drop_headers(old_headers, names), allowed_headers)

    return transform(array(updates), merge)[0]


def _drop_headers(headers: Column, names: Column) -> Column:
    """Drop the headers whose lowercased name is in `names`.

    Wrapping `names` in a one-element array makes Spark evaluate it once instead of once per header.
    """

    def filter_headers(excluded: Column) -> Column:
        return F.filter(
            headers, lambda header: ~array_contains(excluded, lower(header["name"]))
        )

    return transform(array(names), filter_headers)[0]


def _values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]


def _first_header_value(headers: Column, name: str) -> Column:
    return get(_values(headers, name), 0)
