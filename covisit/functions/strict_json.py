"""Strict JSON parsing that accepts exactly one complete value.

`from_json` ignores anything after the first value, and wraps or unwraps arrays to fit the schema. To
prevent this, the input is parsed in an array between two sentinels, which keep their positions only
if the input is exactly one value. The sentinels hold the input's digest, which the input cannot contain.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    get,
    json_array_length,
    lit,
    md5,
    replace,
    schema_of_variant,
    size,
    substring_index,
    when,
)

from covisit.functions.once import bind_once

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Matches a string literal, a structural character, or a run of any other characters.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^"\[\]{},:]++'

# Matches the parser's normalized output for objects, arrays and numbers with a fraction or exponent.
_REFORMATTED_VALUE_PATTERN = (
    r'\A(?:[\[{]|-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?\z|"-?Infinity"\z)'
)


def json_object(text: Column, fields: list[str]) -> Column:
    """Parse the top-level `fields` of a JSON object into a struct of strings; null for any other input."""
    schema = f"struct<{', '.join(f'{name}: string' for name in fields)}>"
    return _parse_with_sentinels(
        text, schema, f'{{"{fields[0]}":"?"}}', lambda sentinel: sentinel[fields[0]]
    )


def parse_json_objects(text: Column, fields: str) -> Column:
    """Parse a JSON array of objects into structs with at least `fields`; null for any other input.

    If an object has duplicate keys, the last value is used.
    """
    schema = f"array<struct<{fields}, digest: string>>"
    return _parse_with_sentinels(
        text,
        schema,
        '[{"digest":"?"}]',
        lambda sentinel: get(sentinel, 0)["digest"],
        may_misfit=True,
    )


def parse_first_json_object(text: Column, fields: str) -> Column:
    """Parse `fields` from a JSON array's first element if it is an object, else null. Other elements may have any type."""
    elements = _parse_with_sentinels(
        text, "array<string>", '["?"]', lambda sentinel: get(sentinel, 0)
    )
    return when(
        text.rlike(r"\A\s*\[\s*\{"), from_json(get(elements, 0), f"struct<{fields}>")
    )


def _parse_with_sentinels(
    text: Column,
    schema: str,
    sentinel_template: str,
    get_digest: Callable[[Column], Column],
    may_misfit: bool = False,
) -> Column:
    """Parse `text` between two copies of `sentinel_template`, where `?` is the digest placeholder.

    Spark skips unreadable fields and only sets the corrupt record column, `fault`. This counts as a syntax
    error unless `may_misfit` allows schema mismatches, in which case the syntax is validated separately.
    """

    def parse_with_digest(digest: Column) -> Column:
        def unwrap_if_valid(parsed: Column) -> Column:
            values = parsed["values"]
            is_well_formed = parsed["fault"].isNull()
            if may_misfit:
                is_well_formed |= json_array_length(text).isNotNull()
            sentinels_match = (get_digest(get(values, 0)) == digest) & (
                get_digest(get(values, 2)) == digest
            )
            return when(
                (size(values) == 3) & sentinels_match & is_well_formed, get(values, 1)
            )

        sentinel = replace(lit(sentinel_template), lit("?"), digest)
        wrapped_json = concat(
            lit('{"values":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
        )
        return bind_once(
            from_json(wrapped_json, f"values array<{schema}>, fault string", _OPTIONS),
            unwrap_if_valid,
        )

    return bind_once(md5(text), parse_with_digest)


def raw_json_value(json_col: str, field: str, value_col: str) -> Column:
    """Restore the original formatting of a `field` parsed by `json_object`; string values stay as parsed.

    `json_col` holds the JSON text and `value_col` the parsed value. Only the rare values that the parser may
    have normalized (e.g. 1.50 to 1.5) are re-extracted, using a token scan that tracks nesting depth.
    """
    is_key_end = "s.depth = 1 AND token = ':'"
    is_value_end = "s.depth = 1 AND token IN (',', '}')"
    next_state_sql = f"""struct(
        s.depth + int(token IN ('{{', '[')) - int(token IN ('}}', ']')) AS depth,
        if(s.depth = 0 OR {is_key_end} OR {is_value_end}, '', s.part || token) AS part,
        if({is_key_end}, get_json_object('[' || s.part || ']', '$[0]') = '{field}', s.is_wanted) AS is_wanted,
        if({is_value_end} AND s.is_wanted, btrim(s.part, ' \\t\\r\\n'), s.found) AS found)"""
    return expr(f"""
        CASE WHEN {value_col} RLIKE r'{_REFORMATTED_VALUE_PATTERN}' OR {value_col} = '0' AND contains({json_col}, '-0')
        THEN aggregate(
            regexp_extract_all({json_col}, r'{_TOKEN_PATTERN}', 0),
            struct(0 AS depth, '' AS part, false AS is_wanted, '' AS found),
            (s, token) -> {next_state_sql},
            s -> if(startswith(s.found, '"'), {value_col}, s.found))
        ELSE {value_col} END""")


def json_scalar(value: Column, data_type: str) -> Column:
    """Cast a variant to `string`, `int` or `double`; null if its JSON type does not match."""
    allowed_types = {
        "string": ["STRING"],
        "int": ["BIGINT"],
        "double": ["BIGINT", "DECIMAL", "DOUBLE"],
    }[data_type]
    return when(
        substring_index(schema_of_variant(value), "(", 1).isin(allowed_types),
        value.try_cast(data_type),
    )
