"""Apply patches whose keys are dotted paths into a document, such as `phones.0.phone_type`.

A path segment is an object's field name or, if numeric, an array index. Missing parents are created
as objects and short arrays are padded with nulls. Each call gets the first status that applies:

- BAD_PATCH: not a JSON object, an empty segment, a path into the id, or a path that extends another
- NOT_FOUND
- BAD_PATH: a path traverses a null or a scalar, or indexes an array by name
- INVALID: the result is not a valid document, or an array would gain over `MAX_PADDING` nulls
- UNCHANGED
- MODIFIED, the only status that changes the document

Whether a path can be set depends on which earlier patches were accepted. Spark therefore sorts each
document ahead of its calls, and a task streams through them, holding one document at a time.

The calls for a hot key are split into slices that are replayed speculatively in parallel, each from
an estimate of its initial document. The next estimate applies only the first and last accepted
patch per path and slice. Only mispredicted slices are replayed, and each pass finalizes at least
one more. Once every slice's initial document equals the previous slice's final document, the result
is identical to sequential execution.
"""

import logging
import sys
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    collect_set,
    explode,
    json_object_keys,
    lit,
    max_by,
    sort_array,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    StructType,
)

from billwright.functions import json_paths as P
from billwright.operators.joins import union_allow_missing_columns
from billwright.operators.slices import SLICE_COLUMN
from billwright.operators.timeline import Timeline
from billwright.schemas import EXTRAS, Field, Table
from billwright.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Pickle by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(P)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each result carries a whole document, so keep batches small to limit memory use.
_RESULTS_PER_BATCH = 256


def set_paths(
    collection: Table, stored: DataFrame, calls: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the patched collection and each call's `status`, with its `document` if MODIFIED."""
    key = collection.id
    document = struct(*collection.columns)
    calls = materialize(calls.select("request_id", "call_name", key, "doc_json"))
    timeline = Timeline.fit(calls, key, ["request_id"])
    calls = timeline.slices.assign(calls)
    documents = stored.select(key, document.alias("document"))
    initial_docs = calls.select(key, SLICE_COLUMN).distinct().join(documents, key)
    outcomes = materialize(_replay_calls(collection, calls, initial_docs))
    if timeline.slices.cuts:
        hot_key_dfs = (
            df.filter(timeline.is_hot) for df in (calls, initial_docs, outcomes)
        )
        outcomes = outcomes.filter(~timeline.is_hot).unionByName(
            _replay_until_converged(collection, *hot_key_dfs)
        )
    latest = _last_documents(outcomes, key)
    merged = stored.join(latest, key, "left").select(
        coalesce("latest", document).alias("row")
    )
    return merged.select("row.*"), outcomes.drop(SLICE_COLUMN)


def _last_documents(outcomes: DataFrame, *group_keys: str) -> DataFrame:
    latest = max_by("document", "request_id").alias("latest")
    return outcomes.filter("status = 'MODIFIED'").groupBy(*group_keys).agg(latest)


def _replay_calls(
    collection: Table, calls: DataFrame, initial_docs: DataFrame
) -> DataFrame:
    """Replay the calls of each id and slice in order, starting from its initial `document`."""
    key = collection.id
    schema = _rules(collection.attributes)

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_doc = None
        for batch in batches:
            for start in range(0, len(batch), _RESULTS_PER_BATCH):
                results = []
                for row in batch.slice(start, _RESULTS_PER_BATCH).to_pylist():
                    if row["request_id"] is None:
                        current_doc = row["document"]
                        continue
                    target_doc = (
                        current_doc
                        if current_doc and current_doc[key] == row[key]
                        else None
                    )
                    status, updated_doc = _apply_patch(
                        target_doc, _settings(row["doc_json"], key), schema
                    )
                    current_doc = updated_doc or current_doc
                    results.append(row | {"status": status, "document": updated_doc})
                yield pa.RecordBatch.from_pylist(results, batch.schema)

    sorted_events = (
        union_allow_missing_columns(
            [calls, initial_docs.select(key, SLICE_COLUMN, "document")]
        )
        .repartition(key, SLICE_COLUMN)
        .sortWithinPartitions(key, SLICE_COLUMN, asc_nulls_first("request_id"))
        .withColumn("status", lit(None).cast("string"))
    )
    return sorted_events.mapInArrow(replay_partition, sorted_events.schema)


def _replay_until_converged(
    collection: Table, calls: DataFrame, initial_docs: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Replay mispredicted slices until every initial document is correct, and return the outcomes."""
    slice_keys = [collection.id, SLICE_COLUMN]
    while True:
        initial_docs = materialize(
            _correct_openings(collection, initial_docs, outcomes)
        )
        mispredicted = initial_docs.filter("was_wrong")
        if not (mispredicted_count := mispredicted.count()):
            return outcomes
        logger.info("Path patches: replaying %d slices", mispredicted_count)
        replayed = _replay_calls(
            collection, calls.join(mispredicted, slice_keys, "left_semi"), mispredicted
        )
        outcomes = materialize(
            outcomes.join(mispredicted, slice_keys, "left_anti").unionByName(replayed)
        )


def _correct_openings(
    collection: Table, initial_docs: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Re-estimate each slice's initial `document` from the summaries of the preceding slices."""
    key = collection.id
    schema = _rules(collection.attributes)

    def propagate_state(summaries: pa.Table) -> pa.Table:
        rows = sorted(summaries.to_pylist(), key=lambda row: row[SLICE_COLUMN])
        current_doc = rows[0]["document"]
        for row in rows:
            row.update(was_wrong=row["document"] != current_doc, document=current_doc)
            if row["was_wrong"]:
                for patch_json in row["patches"] or []:
                    current_doc = (
                        _apply_patch(current_doc, _settings(patch_json, key), schema)[1]
                        or current_doc
                    )
            else:
                current_doc = row["latest"] or current_doc
        return pa.Table.from_pylist(rows, summaries.schema)

    call = struct("request_id", "doc_json")
    boundary_patches = (
        outcomes.filter("status = 'MODIFIED'")
        .withColumn("path", explode(json_object_keys("doc_json")))
        .groupBy(key, SLICE_COLUMN, "path")
        .agg(array(F.min(call), F.max(call)).alias("ends"))
        .withColumn("call", explode("ends"))
        .groupBy(key, SLICE_COLUMN)
        .agg(sort_array(collect_set("call"))["doc_json"].alias("patches"))
    )
    summaries = (
        initial_docs.withColumn("was_wrong", lit(None).cast("boolean"))
        .join(_last_documents(outcomes, key, SLICE_COLUMN), [key, SLICE_COLUMN], "left")
        .join(boundary_patches, [key, SLICE_COLUMN], "left")
    )
    return (
        summaries.groupBy(key)
        .applyInArrow(propagate_state, summaries.schema)
        .drop("latest", "patches")
    )


def _rules(fields: list[Field]) -> StructType:
    """Build a schema from the declared fields, preserving their nullability."""
    schema = StructType()
    for field in (field for field in fields if field is not EXTRAS):
        data_type = (
            ArrayType(_rules(field.elements), False) if field.elements else field.type
        )
        schema.add(field.name, data_type, field.nullable)
    return schema


def _settings(patch_json: str | None, key: str) -> list | None:
    """Parse a patch into (path, value) pairs sorted by path. Return None if it is malformed."""
    try:
        patch = P.parse(patch_json or "")
    except (ValueError, RecursionError):
        return None
    if not isinstance(patch, dict):
        return None
    paths = sorted(name.split(".") for name in patch)
    has_overlap = any(
        next_path[: len(path)] == path for path, next_path in pairwise(paths)
    )
    if has_overlap or any("" in path or path[0] == key for path in paths):
        return None
    return [
        ([P.replace_lone_surrogates(path[0]), *path[1:]], patch[".".join(path)])
        for path in paths
    ]


def _apply_patch(
    document: dict | None, assignments: list | None, schema: StructType
) -> tuple[str, dict | None]:
    """Return a patch's status and, if MODIFIED, the new document. Untouched extras are not parsed."""
    if assignments is None:
        return "BAD_PATCH", None
    if document is None:
        return "NOT_FOUND", None
    patched_extra_names = {path[0] for path, _ in assignments}.difference(schema.names)
    before = {name: P.parse(P.spell(document[name])) for name in schema.names}
    unchanged_extras = []
    for extra in document["extras"]:
        if extra and extra["field_name"] in patched_extra_names:
            before[extra["field_name"]] = P.parse(extra["field_json"] or "null")
        else:
            unchanged_extras.append(extra)
    if not all(P.is_path_reachable(before, path) for path, _ in assignments):
        return "BAD_PATH", None
    try:
        after = before
        for path, value in assignments:
            after = P.with_value_at_path(after, path, value)
        updated_doc = document | _typed(after, schema)
        extras = unchanged_extras + [
            {"field_name": name, "field_json": P.spell(after[name])}
            for name in patched_extra_names
        ]
    except (ValueError, ArithmeticError, RecursionError):
        return "INVALID", None
    if updated_doc == document and all(
        (name, after[name]) in before.items() for name in patched_extra_names
    ):
        return "UNCHANGED", None
    extras.sort(key=lambda extra: (extra or {}).get("field_name") or "")
    return "MODIFIED", updated_doc | {"extras": extras}


def _typed(value: Any, data_type: DataType, nullable: bool = False) -> Any:
    """Convert a JSON value for storage in a `data_type` column. Raise if it is incompatible."""
    match value, data_type:
        case None, _ if nullable:
            return None
        case str(), StringType():
            return P.replace_lone_surrogates(value)
        case bool(), BooleanType():
            return value
        case P.Number(text), IntegerType() if -(2**31) <= int(text) < 2**31:
            return int(text)
        case P.Number(text), DecimalType(precision=precision, scale=scale):
            rounded = Decimal(text).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
            if abs(rounded) < 10 ** (precision - scale):
                return rounded
        case list(), ArrayType(elementType=element_type):
            return [_typed(element, element_type) for element in value]
        case dict(), StructType(fields=fields):
            return {
                f.name: _typed(value.get(f.name), f.dataType, f.nullable)
                for f in fields
            }
    raise ValueError(f"not of type {data_type.simpleString()}")
