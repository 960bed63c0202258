"""JSON Schema validation of variant columns using Spark expressions."""

import json
import operator
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns matching the ``schema_of_variant`` output for each JSON type.
_TYPE_PATTERNS = {
    "object": "^OBJECT",
    "array": "^ARRAY",
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "null": "^VOID",
    "number": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)",
}

# Maps each limit keyword to the type it applies to and the comparison that detects a violation.
_LIMITS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return an array with ``path: keyword`` for each schema violation; empty for SQL null.

    Unsupported keywords raise ``ValueError`` rather than silently passing validation.
    """
    if unsupported := schema.keys() - _KEYWORDS - _LIMITS.keys() - _ANNOTATIONS:
        raise ValueError(f"{path}: unsupported schema keywords {sorted(unsupported)}")
    messages = [
        F.when(is_violated, f"{path}: {keyword}")
        for keyword, is_violated in _build_checks(value, schema)
    ]
    violations = [F.array_compact(F.array(*messages).cast("array<string>"))]
    for name, property_schema in schema.get("properties", {}).items():
        violations.append(
            find_violations(
                _get_properties(value)[name], property_schema, f"{path}.{name}"
            )
        )
    if "items" in schema:
        violations.append(
            _find_element_violations(
                value.try_cast("array<variant>"), schema["items"], f"{path}[]"
            )
        )
    if isinstance(additional_schema := schema.get("additionalProperties"), Mapping):
        violations.append(
            _find_element_violations(
                F.map_values(_get_additional_properties(value, schema)),
                additional_schema,
                f"{path}.*",
            )
        )
    return F.concat(*violations)


def _build_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", ~F.array_max(
            F.array(*(_has_type(value, name) for name in type_names))
        )
    if "enum" in schema:
        allowed = [
            F.to_json(F.parse_json(F.lit(json.dumps(item)))) for item in schema["enum"]
        ]
        yield "enum", ~F.to_json(value).isin(allowed)
    text = F.when(_has_type(value, "string"), value.try_cast("string"))
    if "pattern" in schema:
        yield "pattern", ~text.rlike(schema["pattern"])
    operands_by_type = {
        "number": F.when(_has_type(value, "number"), value.try_cast("double")),
        "string": F.length(text),
        "array": F.array_size(value.try_cast("array<variant>")),
    }
    for keyword, (type_name, violates) in _LIMITS.items():
        if keyword in schema:
            yield keyword, violates(operands_by_type[type_name], schema[keyword])
    for name in schema.get("required", ()):
        yield f"required {name}", ~F.map_contains_key(_get_properties(value), name)
    if schema.get("additionalProperties") is False:
        yield "additionalProperties", F.array_size(
            F.map_keys(_get_additional_properties(value, schema))
        ) > 0


def _has_type(value: Column, type_name: str) -> Column:
    if type_name == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return F.schema_of_variant(value).rlike(_TYPE_PATTERNS[type_name])


def _get_properties(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _get_additional_properties(value: Column, schema: Mapping) -> Column:
    declared = list(schema.get("properties", ()))
    return F.map_filter(_get_properties(value), lambda name, _: ~name.isin(declared))


def _find_element_violations(values: Column, schema: Mapping, path: str) -> Column:
    violations = F.flatten(
        F.transform(values, lambda value: find_violations(value, schema, path))
    )
    return F.coalesce(F.array_distinct(violations), F.array())
