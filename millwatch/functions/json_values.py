"""Strict JSON parsing in SQL. Variants preserve the original types; ``from_json`` would coerce strings to numbers."""

from __future__ import annotations


def parse_json_object(json_str: str) -> str:
    """Parse a JSON string into a map, or return null unless it contains exactly one object."""
    # Spark ignores trailing content after the first value. To detect it, wrap the input in an array that ends with
    # a sentinel: the input's own hash, which it cannot contain. Reaching the sentinel proves all input was parsed.
    sentinel = f"sha2({json_str}, 256)"
    values = f"""try_cast(try_parse_json(concat('[', {json_str}, ',"', {sentinel}, '"]')) AS array<variant>)"""
    is_single_value = f"size(found) = 2 AND {as_string('get(found, 1)')} = {sentinel}"
    return f"transform(array({values}), found -> CASE WHEN {is_single_value} THEN {as_map('found[0]')} END)[0]"


def as_map(value: str) -> str:
    """Cast a JSON object to a map of variants; return null for any other type."""
    return f"try_cast({value} AS map<string, variant>)"


def as_array(value: str) -> str:
    """Cast a JSON array to an array of variants; return null for any other type."""
    return f"try_cast({value} AS array<variant>)"


def as_string(value: str) -> str:
    """Cast a JSON string to a SQL string; return null for any other type."""
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN CAST({value} AS string) END"


def is_missing_or_null(value: str) -> str:
    """Check whether a field is missing or JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def as_double_map(value: str) -> str:
    """Cast a JSON object containing only numbers to a map of doubles; return null for any other value."""
    all_numeric = f"forall(map_values({as_map(value)}), each -> schema_of_variant(each) RLIKE '^(BIGINT|DECIMAL|DOUBLE)')"
    return f"CASE WHEN {all_numeric} THEN CAST({value} AS map<string, double>) END"
