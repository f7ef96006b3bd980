"""Strict JSON parsing with a fixed schema.

``from_json`` stops after the first value, so it accepts trailing garbage and concatenated
documents. To reject these, the input is wrapped in an array that ends with a sentinel. The sentinel
is parsed as the second element only if the input is exactly one complete value.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.schemas import Fields, to_struct_ddl

# Randomised so that the input cannot spoof the sentinel.
_END_MARKER = f"_end_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column, fields: Fields) -> Column:
    """Parse a single JSON object into a struct, returning null for any other input.

    A field of the wrong type, such as a quoted number, becomes null without affecting the others.
    """
    item_type = to_struct_ddl({**fields, _END_MARKER: "boolean"})
    wrapped_json = F.concat(F.lit("["), text, F.lit(f',{{"{_END_MARKER}":true}}]'))

    def unwrap_object(items: Column) -> Column:
        is_complete = (F.size(items) == 2) & F.get(items, 1)[_END_MARKER]
        return F.when(is_complete, F.get(items, 0).dropFields(_END_MARKER))

    parsed = F.from_json(wrapped_json, f"array<{item_type}>", _STRICT_JSON_OPTIONS)
    return F.transform(F.array(parsed), unwrap_object)[0]


def parse_objects(text: Column, fields: Fields) -> Column:
    """Parse a JSON object or array of objects into an array of structs; otherwise return null."""
    item_type = to_struct_ddl({**fields, _END_MARKER: "boolean"})
    wrapped_json = F.concat(F.lit("["), text, F.lit(f',[{{"{_END_MARKER}":true}}]]'))

    def unwrap_array(arrays: Column) -> Column:
        items = F.get(arrays, 0)
        is_complete = (F.size(arrays) == 2) & F.get(F.get(arrays, 1), 0)[_END_MARKER]
        all_objects = F.forall(items, lambda item: item.isNotNull())
        return F.when(
            is_complete & all_objects,
            F.transform(items, lambda x: x.dropFields(_END_MARKER)),
        )

    parsed = F.from_json(
        wrapped_json, f"array<array<{item_type}>>", _STRICT_JSON_OPTIONS
    )
    array_result = F.transform(F.array(parsed), unwrap_array)[0]
    object_result = F.transform(
        F.array(parse_object(text, fields)),
        lambda item: F.when(item.isNotNull(), F.array(item)),
    )[0]
    return F.when(text.rlike(r"\A\s*\["), array_result).otherwise(object_result)
