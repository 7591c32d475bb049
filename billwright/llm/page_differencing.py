"""Main text extraction by comparing each web page with its nearest neighbours on the same host.

Pages with similar URLs share a template. Aligning their lines by longest common subsequence
identifies the template lines, which are removed. Markup is then used to remove boilerplate that
varies between pages, such as adverts and comments.

Only line hashes are shuffled to pair the pages, and large hosts are split across blocks.
"""

import hashlib
from collections.abc import Iterator
from itertools import islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    md5,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from billwright.llm.alignment import aligned_positions
from billwright.llm.html_lines import ARTICLE, FURNITURE, UNMARKED, Line, text_lines
from billwright.llm.rows import field, with_row_key, map_texts, unpack_rows
from billwright.llm.urls import url_host, url_path
from billwright.operators.joins import (
    join_summary,
    union_all,
    union_allow_missing_columns,
)
from billwright.operators.numbering import assign_ids
from billwright.sources.scratch import materialize

# These control task size and the number of passes. They do not affect the results.
_URLS_PER_BLOCK = 64
_VERSIONS_PER_SHARD = 64
_PARTNERS_PER_TILE = 256
_RADIUS_GROWTH_FACTOR = 16

# Minimum number of neighbours, all agreeing, required to remove a line marked up as content.
_CONTENT_QUORUM = 4

_TILE_KEYS = ["block", "shard", "start"]
_ALIGNMENT_SCHEMA = pa.schema(
    {
        "version": pa.binary(),
        "remoteness": pa.list_(pa.int64()),
        "shared": pa.list_(pa.int32()),
    }
)


def extract_main_text(pages: DataFrame, neighbours: int = 6) -> DataFrame:
    """Add the article's `lines`, `text` and `n_chars` to pages (`page_id`, `url`, `html`).

    Each page is aligned with up to `neighbours` pages on its host: those with the longest common
    URL prefix, excluding its own URL and pages that contain all its lines. Outside marked content,
    a line is removed if half of them share it. Inside it, all must, as articles may quote each other.

    Pages on a host with identical lines are deduplicated to their first URL. Differing captures of
    a URL are aligned separately, and the one with the most lines serves as a neighbour to others.

    `text` is the lines joined by one space, and empty if there are none or the HTML is null. A page
    without a usable URL or without neighbours is extracted using only its markup. `n_shared_lines`
    counts the lines removed by the comparison.

    Pages are not truncated. Rows with null or duplicate ids are processed normally. Other columns
    are preserved unless an output column has the same name. Empty input gives empty output.
    """
    if neighbours < 1:
        raise ValueError("a page needs at least one neighbour to be compared with")
    pages = with_row_key(pages, "page_id")
    extracted = map_texts(
        _extract_articles,
        "lines array<string>, n_shared_lines bigint",
        field("html"),
        col("common"),
        col("universal"),
    )
    text = array_join("extracted.lines", " ")
    shared_lines = materialize(_shared_lines(pages, neighbours))
    return unpack_rows(
        pages.join(shared_lines, "key", "left").withColumn("extracted", extracted),
        lines=col("extracted.lines"),
        text=text,
        n_chars=length(text).cast("bigint"),
        n_shared_lines=col("extracted.n_shared_lines"),
    )


def _shared_lines(pages: DataFrame, neighbours: int) -> DataFrame:
    """Return each page's line indices shared by half (`common`) and all (`universal`) neighbours.

    Pages on a host with identical lines form one `version`, which is compared only once.
    """
    hashed_pages = pages.select(
        "key",
        url_host(field("url")).alias("host"),
        url_path(field("url")).alias("path"),
        map_texts(_line_hashes, "array<bigint>", field("html")).alias("hashes"),
    )
    version = unhex(md5(to_json(struct("host", "hashes"))))
    hashed_pages = materialize(
        hashed_pages.filter("host IS NOT NULL AND size(hashes) > 0").withColumn(
            "version", version
        )
    )
    votes = col("votes")
    voter_count = col("voters")

    def filter_by_quorum(quorum: Column) -> Column:
        qualifying_lines = F.filter(
            votes, lambda line, i: get(votes, i + quorum.cast("int") - 1) == line
        )
        return array_distinct(qualifying_lines)

    shared_lines = _votes(_placed_versions(hashed_pages), neighbours).select(
        "version",
        filter_by_quorum(
            greatest(ceil(voter_count / 2), least(voter_count, lit(2)))
        ).alias("common"),
        filter_by_quorum(greatest(voter_count, lit(_CONTENT_QUORUM))).alias(
            "universal"
        ),
    )
    page_versions = hashed_pages.select("key", "version")
    shared_lines = shared_lines.filter("size(common) > 0")
    return join_summary(page_versions, shared_lines, "version", "inner").drop("version")


def _placed_versions(hashed_pages: DataFrame) -> DataFrame:
    """Assign each version the sort position (`place`) of its first URL.

    `is_partner` marks each URL's longest version as a candidate neighbour for other pages.
    URLs with many versions are split into shards.
    """
    url_cols = ["host", "path"]
    versions = materialize(
        hashed_pages.groupBy("host", "version").agg(
            F.min("path").alias("path"), first("hashes").alias("hashes")
        )
    )
    urls = versions.groupBy(*url_cols).agg(
        F.max(struct(size("hashes"), "version"))["version"].alias("longest"),
        ceil(count("*") / _VERSIONS_PER_SHARD).alias("shards"),
    )
    urls, _ = assign_ids(urls, url_cols, "place", 0)
    return materialize(
        join_summary(versions, urls, url_cols, "inner")
        .withColumn("is_partner", col("version") == col("longest"))
        .withColumn("shard", pmod(xxhash64("version"), col("shards")))
        .drop("longest", "shards")
    )


def _votes(versions: DataFrame, neighbours: int) -> DataFrame:
    """Return each version's neighbour count (`voters`) and sorted shared line indices (`votes`).

    A line gets one vote per neighbour that shares it. The nearest pages are adjacent in URL order.
    A version that skips enough of them to reach its search radius is unresolved and is retried with
    a larger radius, up to its entire host if necessary.
    """
    candidates = versions.filter("is_partner").drop("shard", "version")
    distance_window = Window.partitionBy("version").orderBy("remoteness")
    resolved_dfs, radius = [], 2 * neighbours
    while True:
        line_votes = materialize(
            _alignments(versions, candidates, neighbours, radius)
            .withColumn("rank", row_number().over(distance_window))
            .filter(col("rank") <= neighbours)
            .groupBy("version")
            .agg(
                count("*").alias("voters"),
                sort_array(flatten(collect_list("shared"))).alias("votes"),
                bool_or(isnull("shared")).alias("is_open"),
            )
        )
        resolved_dfs.append(line_votes.filter("NOT is_open"))
        if line_votes.filter("is_open").count() == 0:
            return union_all(resolved_dfs)
        versions = versions.join(line_votes.filter("is_open"), "version", "left_semi")
        radius *= _RADIUS_GROWTH_FACTOR


def _alignments(
    versions: DataFrame, candidates: DataFrame, neighbours: int, radius: int
) -> DataFrame:
    """Align each block of versions with the candidates within `radius`, one tile at a time."""
    first_position = col("block") * _URLS_PER_BLOCK - radius
    last_position = first_position + _URLS_PER_BLOCK - 1 + 2 * radius
    tiled_versions = (
        versions.withColumn("block", floor(col("place") / _URLS_PER_BLOCK))
        .withColumn(
            "start",
            explode(sequence(first_position, last_position, lit(_PARTNERS_PER_TILE))),
        )
        .withColumn("is_partner", lit(False))
    )
    positions = sequence(
        "start", least(col("start") + _PARTNERS_PER_TILE - 1, last_position)
    )
    tile_positions = (
        tiled_versions.select(*_TILE_KEYS)
        .distinct()
        .withColumn("place", explode(positions))
    )

    def align_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_compare_tile(tile, neighbours, radius)), _ALIGNMENT_SCHEMA
        )

    return (
        union_allow_missing_columns(
            [tiled_versions, tile_positions.join(candidates, "place")]
        )
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            align_tile, "version binary, remoteness array<bigint>, shared array<int>"
        )
    )


def _compare_tile(tile: pa.Table, neighbours: int, radius: int) -> Iterator[dict]:
    pages = tile.to_pylist()
    candidates = [page for page in pages if page["is_partner"]]
    for page in pages:
        if not page["is_partner"]:
            yield from islice(_by_nearness(page, candidates, radius), neighbours)


def _by_nearness(page: dict, candidates: list[dict], radius: int) -> Iterator[dict]:
    """Yield the line indices `shared` with each candidate, nearest first.

    Candidates containing all the page's lines are skipped. `shared` is null at the search radius.
    """

    def distance(candidate: dict) -> int:
        return abs(page["place"] - candidate["place"])

    def sort_key(candidate: dict) -> list[int]:
        prefix = commonprefix([page["path"], candidate["path"]])
        return [-len(prefix), distance(candidate), candidate["place"] - page["place"]]

    nearby_candidates = [
        c for c in candidates if c["host"] == page["host"] and 0 < distance(c) <= radius
    ]
    for candidate in sorted(nearby_candidates, key=sort_key):
        is_boundary = distance(candidate) == radius
        shared_indices = (
            None
            if is_boundary
            else aligned_positions(page["hashes"], candidate["hashes"])
        )
        if is_boundary or len(shared_indices) < len(page["hashes"]):
            yield {
                "version": page["version"],
                "remoteness": sort_key(candidate),
                "shared": shared_indices,
            }


def _line_hashes(pages: list[bytes]) -> Iterator[list[int]]:
    for page in pages:
        lines = text_lines(page.decode(errors="replace"))
        digests = (
            hashlib.blake2b(line.text.encode(), digest_size=8).digest()
            for line in lines
        )
        yield [int.from_bytes(digest, "little", signed=True) for digest in digests]


def _extract_articles(
    pages: list[bytes], *verdicts: list
) -> Iterator[tuple[list[str], int]]:
    for page, common, universal in zip(pages, *verdicts):
        lines = text_lines(page.decode(errors="replace"))
        template_indices = _template_lines(lines, common or [], universal or [])
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in template_indices
        ]
        yield _select_article_lines(remaining_lines), len(template_indices)


def _template_lines(
    lines: list[Line], common: list[int], universal: list[int]
) -> set[int]:
    """Return the indices of the template lines to remove.

    Marked content is kept if the neighbours share most of it, as they are versions of one article.
    """
    shared_content = {i for i in universal if lines[i].zone > UNMARKED}
    content_chars = sum(len(line.text) for line in lines if line.zone > UNMARKED)
    if 2 * sum(len(lines[i].text) for i in shared_content) > content_chars:
        shared_content = set()
    return shared_content | {i for i in common if lines[i].zone <= UNMARKED}


def _select_article_lines(lines: list[Line]) -> list[str]:
    """Return the headline and innermost zone with prose, keeping link lines only in an article."""
    lines = [line for line in lines if line.zone != FURNITURE]
    zone = max((line.zone for line in lines if not line.is_links), default=ARTICLE)
    return [
        line.text
        for line in lines
        if line.zone == zone == ARTICLE
        or (not line.is_links and (line.zone == zone or line.block == "h1"))
    ]
