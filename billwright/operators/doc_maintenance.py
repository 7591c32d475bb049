"""Bulk document maintenance, with the same result as applying the calls sequentially.

Unlike in the relational tables, callers choose the ids, an id can be reused after a delete, deletes
have no referential checks, and a null in a patch overwrites the stored value. A patch is an object
of top-level fields to set. It is well-formed if none of its keys is the id or a dotted path.

Documents are not rebuilt after each call. A call is converted to a list of field assignments, each
a field name and its value as JSON text. A field's final value is its last assignment after the
document's last delete.

Each call gets the first status that applies:

- create: INVALID, DUPLICATE_KEY, INSERTED
- update and deactivate: BAD_PATCH, NOT_FOUND, INVALID, UNCHANGED, MODIFIED
- delete: NOT_FOUND, DELETED
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    forall,
    from_json,
    get,
    inline,
    inline_outer,
    isnull,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_keys,
    max_by,
    sort_array,
    struct,
    substring_index,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from billwright.functions import json_values as J
from billwright.functions.conditions import all_of
from billwright.operators import documents
from billwright.operators.joins import (
    first_calls,
    semi_join,
    anti_join,
    with_match_flag,
)
from billwright.operators.timeline import Timeline
from billwright.schemas import EXTRAS, ID, Field, Table
from billwright.sources.scratch import materialize

_DEACTIVATION_PATCH = '{"active":false}'


@dataclass(frozen=True)
class MaintainedDocuments:
    """The updated collection, each call's status, and the rejected calls with their raw JSON."""

    documents: DataFrame
    outcomes: DataFrame
    refused: DataFrame


def deactivate_documents(
    collection: Table, stored: DataFrame, calls: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deactivate the targeted documents. Return the updated collection and each call's status."""
    key = collection.id
    flagged = with_match_flag(stored, calls.select(key).distinct(), key, "is_named")
    deactivated = flagged.withColumn("active", col("active") & ~col("is_named")).drop(
        "is_named"
    )

    effective_calls = first_calls(calls, key).join(
        stored.filter("active"), key, "left_semi"
    )
    calls = with_match_flag(calls, effective_calls, "request_id", "is_effective")
    calls = with_match_flag(calls, stored, key, "is_found")
    status = (
        when(col("is_effective"), "MODIFIED")
        .when(col("is_found"), "UNCHANGED")
        .otherwise("NOT_FOUND")
    )
    return deactivated, calls.select("request_id", status.alias("status"), key)


def delete_documents(
    collection: Table, stored: DataFrame, calls: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Delete the targeted documents. Return the updated collection and each call's status."""
    key = collection.id
    effective_calls = first_calls(calls, key).join(stored, key, "left_semi")
    status = when(col("is_effective"), "DELETED").otherwise("NOT_FOUND")
    outcomes = with_match_flag(
        calls, effective_calls, "request_id", "is_effective"
    ).select("request_id", status.alias("status"), key)
    return anti_join(stored, calls, key), outcomes


def update_documents(
    collection: Table, stored: DataFrame, calls: DataFrame
) -> MaintainedDocuments:
    """Apply an update-only log. With no creates or deletes, it needs one less pass than a mixed log."""
    calls = with_match_flag(
        _read_calls(collection, calls), stored, collection.id, "exists"
    )
    classified_calls = materialize(
        calls.withColumns({"life": lit(0), "status": _status(collection)})
    )
    timeline = Timeline.fit(classified_calls, collection.id, ["request_id"])
    return MaintainedDocuments(
        *_apply(collection, stored, classified_calls, timeline),
        _rejected_calls(classified_calls)
    )


def maintain_documents(
    collection: Table, stored: DataFrame, calls: DataFrame
) -> MaintainedDocuments:
    """Apply a mixed log of create, update, deactivate and delete calls.

    A document exists after any valid create and is absent after any delete, whether or not that
    call succeeded. Existence therefore depends only on the latest such call, not on its outcome.
    `life` is a generation number: it counts the deletes before a call, which distinguishes
    successive documents that share an id.
    """
    calls = with_match_flag(
        _read_calls(collection, calls), stored, collection.id, "is_stored"
    )
    calls = materialize(calls)
    timeline = Timeline.fit(calls, collection.id, ["request_id"])

    is_create = col("action") == "create"
    is_delete = col("action") == "delete"
    exists_after = when(is_create & col("is_valid"), True).when(is_delete, False)
    history = timeline.with_preceding(
        calls.drop("call_name", "doc_json"),
        sums={"life": is_delete.cast("int")},
        latest={"exists": exists_after},
    )
    history = history.withColumn("exists", coalesce("exists", "is_stored"))
    classified_calls = materialize(history.withColumn("status", _status(collection)))
    rejected = (
        _rejected_calls(classified_calls)
        .select("request_id", "status")
        .join(calls, "request_id")
    )
    return MaintainedDocuments(
        *_apply(collection, stored, classified_calls, timeline), rejected
    )


def _settable_fields(collection: Table) -> list[Field]:
    return [field for field in collection.attributes if field is not EXTRAS]


def _field_assignment(field: Field, value: Column) -> Column:
    """Encode a declared field like an `extras` entry. `to_json` needs the array for scalars and null."""
    field_json = to_json(array(value))
    return struct(lit(field.name).alias("field_name"), field_json.alias("field_json"))


def _read_calls(collection: Table, calls: DataFrame) -> DataFrame:
    """Parse each call independently into its action, target id, validity flags and assignments."""
    action, payload = col("action"), col("given")
    is_create = action == "create"

    def is_set(field: Field) -> Column:
        return is_create | payload[field.name].isNotNull()

    is_valid = all_of(
        ~is_set(field) | documents.fits(payload[field.name], field)
        for field in documents.declared_fields(collection)
    )
    is_well_formed = forall(
        map_keys("members"), lambda name: (name != collection.id) & ~name.contains(".")
    )
    declared = [
        when(
            is_set(field),
            _field_assignment(field, J.read_as(payload[field.name], field.type)),
        )
        for field in _settable_fields(collection)
    ]
    undeclared = documents.undeclared_fields(collection)
    payload_id = when(col("is_valid"), J.read_as(payload[collection.id], ID))

    calls = calls.withColumn("action", substring_index("call_name", "_", 1))
    payload_json = when(action == "deactivate", _DEACTIVATION_PATCH).otherwise(
        col("doc_json")
    )
    return (
        documents.parse_documents(calls, payload_json, collection)
        .withColumn("is_valid", is_valid)
        .select(
            "request_id",
            "call_name",
            "doc_json",
            "action",
            when(is_create, payload_id)
            .otherwise(col(collection.id))
            .alias(collection.id),
            is_well_formed.eqNullSafe(True).alias("is_well_formed"),
            "is_valid",
            concat(array_compact(array(*declared)), undeclared).alias("settings"),
        )
    )


def _status(collection: Table) -> Column:
    """Derive a call's status, given whether its document `exists`. Accepted patches get APPLIED."""
    is_create = col("action") == "create"
    is_delete = col("action") == "delete"
    is_valid = col("is_valid")
    exists = col("exists")
    return (
        when(is_create & ~is_valid, "INVALID")
        .when(is_create, when(exists, "DUPLICATE_KEY").otherwise("INSERTED"))
        .when(~is_delete & ~col("is_well_formed"), "BAD_PATCH")
        .when(isnull(collection.id) | ~exists, "NOT_FOUND")
        .when(is_delete, "DELETED")
        .when(~is_valid, "INVALID")
        .otherwise("APPLIED")
    )


def _apply(
    collection: Table,
    stored: DataFrame,
    classified_calls: DataFrame,
    timeline: Timeline,
) -> tuple[DataFrame, DataFrame]:
    """Return the updated documents and each call's final status."""
    modifying_ids = materialize(
        _modifying_calls(collection, stored, classified_calls, timeline)
    )
    status = (
        when(col("status") != "APPLIED", col("status"))
        .when(col("modifies"), "MODIFIED")
        .otherwise("UNCHANGED")
    )
    outcomes = with_match_flag(
        classified_calls, modifying_ids, "request_id", "modifies"
    )
    outcomes = outcomes.withColumn("status", status)
    updated_docs = _with_changes(
        collection, stored, _final_settings(collection, outcomes)
    )
    return updated_docs, outcomes.select("request_id", "status", collection.id)


def _rejected_calls(classified_calls: DataFrame) -> DataFrame:
    return classified_calls.filter(
        "action IN ('create', 'update') AND status NOT IN ('INSERTED', 'APPLIED')"
    )


def _modifying_calls(
    collection: Table,
    stored: DataFrame,
    classified_calls: DataFrame,
    timeline: Timeline,
) -> DataFrame:
    """Return the request ids of the patches that change at least one field's preceding value.

    Stored values are included as assignments with a null request id, so they sort before all calls.
    """
    key = collection.id
    fields = _settable_fields(collection)
    stored_values = concat(
        array(*(_field_assignment(f, col(f.name)) for f in fields)), "extras"
    )
    patched_docs = semi_join(
        stored, classified_calls.filter("status = 'APPLIED' AND life = 0"), key
    )
    initial_assignments = patched_docs.select(
        key, lit(0).alias("life"), inline(stored_values)
    )
    call_assignments = classified_calls.filter(
        "status IN ('INSERTED', 'APPLIED')"
    ).selectExpr(
        key, "life", "request_id", "status = 'APPLIED' AS is_patch", "inline(settings)"
    )

    field_json = col("field_json")
    is_declared = col("field_name").isin([field.name for field in fields])
    assignments = call_assignments.unionByName(
        initial_assignments, allowMissingColumns=True
    ).withColumn(
        "field_json",
        when(is_declared, field_json).otherwise(J.canonical_json(field_json)),
    )
    return (
        timeline.with_preceding(
            assignments, latest={"before": field_json}, within=["life", "field_name"]
        )
        .filter(col("is_patch") & ~field_json.eqNullSafe(col("before")))
        .select("request_id")
        .distinct()
    )


def _final_settings(collection: Table, outcomes: DataFrame) -> DataFrame:
    """Return each affected id's last delete and a map of the fields `changed` since then.

    A delete is represented as an assignment with a null field name. Only the latest assignment per
    field is collected, so a frequently patched document costs no more than any other.
    """
    is_delete = col("status") == "DELETED"
    deleted_by = col("deleted_by")
    live_assignments = F.filter(
        "settings", lambda s: deleted_by.isNull() | (s["set_by"] > deleted_by)
    )
    changed_fields = map_from_arrays("settings.field_name", "settings.field_json")
    return (
        outcomes.filter(is_delete | col("status").isin("INSERTED", "MODIFIED"))
        .select(
            collection.id, "request_id", inline_outer(when(~is_delete, col("settings")))
        )
        .groupBy(collection.id, "field_name")
        .agg(
            max_by("field_json", "request_id").alias("field_json"),
            F.max("request_id").alias("set_by"),
        )
        .groupBy(collection.id)
        .agg(
            F.max(when(isnull("field_name"), col("set_by"))).alias("deleted_by"),
            collect_list(struct("field_name", "field_json", "set_by")).alias(
                "settings"
            ),
        )
        .withColumn("settings", live_assignments)
        .select(collection.id, "deleted_by", changed_fields.alias("changed"))
    )


def _with_changes(
    collection: Table, stored: DataFrame, final_assignments: DataFrame
) -> DataFrame:
    """Upsert the assignments, dropping documents that have none since their last delete."""
    fields = _settable_fields(collection)
    declared_names = [field.name for field in fields]

    def get_assigned_json(name: Column) -> Column:
        return try_element_at("changed", name)

    def merge_field(field: Field) -> Column:
        field_json = get_assigned_json(lit(field.name))
        new_value = get(from_json(field_json, ArrayType(field.type)), 0)
        return (
            when(field_json.isNull(), col(field.name))
            .otherwise(new_value)
            .alias(field.name)
        )

    new_extras = map_entries(
        map_filter("changed", lambda name, _: ~name.isin(declared_names))
    )
    unchanged_extras = F.filter(
        coalesce("extras", array()),
        lambda extra: isnull("deleted_by")
        & get_assigned_json(extra["field_name"]).isNull(),
    )
    merged_extras = sort_array(concat(unchanged_extras, new_extras.cast(EXTRAS.type)))
    extras = when(isnull("changed"), col("extras")).otherwise(merged_extras)
    return (
        stored.join(final_assignments, collection.id, "full")
        .filter("changed IS NULL OR size(changed) > 0")
        .select(collection.id, *map(merge_field, fields), extras.alias("extras"))
    )
