"""Serving store format: one key per project, mapped to a JSON list of recommended projects.

recom_cid_andprojectid_to_hids^7^88 -> [{"item":{"cityid":7,"projectId":"12"},"value":0.01}]
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    nullif,
    regexp_extract,
    struct,
    transform,
)

from covisit.functions.strict_json import (
    parse_first_json_object,
    parse_json_objects,
    json_scalar,
)

# Prefix that the website prepends to `city^project` when looking up recommendations.
KEY_PREFIX = "recom_cid_andprojectid_to_hids^"

_UNPADDED_INT_PATTERN = "(0|[1-9][0-9]{0,9})"
_LIST_KEY_PATTERN = (
    rf"\A\Q{KEY_PREFIX}\E{_UNPADDED_INT_PATTERN}\^{_UNPADDED_INT_PATTERN}\z"
)

# Read the fields as variants to preserve their JSON types.
_ENTRY_SCHEMA = "item: struct<cityid: variant, projectId: variant>, value: variant"


def store_key() -> Column:
    """Build the store key from the `city` and `project` columns."""
    return concat(lit(KEY_PREFIX), "city", lit("^"), "project").alias("store_key")


def store_value(score_field: str) -> Column:
    """Serialize `entries` to the store's JSON format, using `score_field` as each entry's value."""
    item_sql = "named_struct('cityid', city, 'projectId', string(e.rec_project))"
    return expr(
        f"to_json(transform(entries, e -> named_struct('item', {item_sql}, 'value', e.{score_field}))) AS store_value"
    )


def is_recommender_key(key: Column) -> Column:
    """Check whether a key belongs to the recommender rather than another application."""
    return key.startswith(KEY_PREFIX)


def parse_store_key(key: Column) -> list[Column]:
    """Parse a key into `city` and `project`; at least one is null if it is not a valid `store_key`."""
    parts = (
        nullif(regexp_extract(key, _LIST_KEY_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return [
        part.try_cast("int").alias(name)
        for part, name in zip(parts, ("city", "project"))
    ]


def parse_stored_entries(value: Column) -> Column:
    """Parse a JSON array into `(rec_city, rec_project, score)` structs; missing or invalid fields are null."""
    return transform(
        parse_json_objects(value, _ENTRY_SCHEMA),
        lambda entry: struct(
            json_scalar(entry["item"]["cityid"], "int").alias("rec_city"),
            json_scalar(entry["item"]["projectId"], "string").alias("rec_project"),
            json_scalar(entry["value"], "double").alias("score"),
        ),
    )


def top_project(value: Column) -> Column:
    """Return the first project id in a stored list, or null if there is none."""
    return json_scalar(
        parse_first_json_object(value, _ENTRY_SCHEMA)["item"]["projectId"], "string"
    )
