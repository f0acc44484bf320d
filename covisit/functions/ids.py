"""Parse logged city and project ids and derive keys from them.

A logged project id is a type character, five ignored characters and a zero-padded number.
Project numbers are not unique across cities, so an *item* has the composite key `(city, project)`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, substr, when

# Logged project id format: the type prefix for new projects, and the 1-based start position
# of the number in new-project ids and in resale and rental house ids.
NEW_PROJECT_TYPE = "1"
PROJECT_NUMBER_START = 7
HOUSE_NUMBER_START = 8

ITEM_COLUMNS = ["city", "project"]


def is_whole_number(text: Column) -> Column:
    """Check whether `text` contains only ASCII digits and fits in an int; false for null.

    A cast alone would accept signs and surrounding whitespace, and a failed cast is
    far slower than the regex.
    """
    return (
        text.rlike(r"\A0*[0-9]{1,10}\z") & (text.try_cast("bigint") < 2**31)
    ).eqNullSafe(True)


def is_new_project(project_id: Column) -> Column:
    """Check whether an id has the new-project type, the only type that gets recommendations."""
    return project_id.startswith(NEW_PROJECT_TYPE)


def project_digits(project_id: Column) -> Column:
    """Extract the project number substring from a new-project id, without validating it."""
    return substr(project_id, lit(PROJECT_NUMBER_START))


def house_number(project_id: Column) -> Column:
    """Extract the house number from an id as an unpadded decimal string; null if missing or invalid."""
    suffix = substr(project_id, lit(HOUSE_NUMBER_START))
    return when(
        suffix.rlike(r"\A[+-]?[0-9]+\z"), suffix.try_cast("bigint").cast("string")
    )


def item_id() -> Column:
    """Build the string item id, `city_project`."""
    return expr("concat(city, '_', project) AS item_id")


def item_key() -> Column:
    """Pack `city` and `project` into one bigint key that sorts by city, then project."""
    return expr("shiftleft(bigint(city), 32) + project AS item")


def unpack_item_key(key_col: str = "item", name_template: str = "{}") -> list[Column]:
    """Unpack an `item_key` into city and project columns, named with a template such as `root_{}`."""
    return [
        expr(f"int(shiftright({key_col}, 32)) AS {name_template.format('city')}"),
        expr(f"int({key_col} & 4294967295) AS {name_template.format('project')}"),
    ]
