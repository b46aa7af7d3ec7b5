"""Strict JSON object parsing."""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_JSON_SEGMENT_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^"]++'


def parse_json_fields(text: Column, names: Iterable[str], field_type: str) -> Column:
    """Parse the named fields into a struct, or null unless ``text`` is exactly one JSON object.

    ``field_type`` is ``string`` to read values as text or ``variant`` to preserve their JSON
    types. For duplicate keys, the last value is used.

    Spark's parser is lenient in two ways. It continues after a malformed field, so the corrupt
    record column is checked. It also stops after the first value, accepting ``{} junk``, so a
    checksum is appended that is only parsed if the input has no trailing content.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"pair":['), text, F.lit(',{"_seal":"'), checksum, F.lit('"}]}')
    )
    fields_ddl = ", ".join(f"{name}: {field_type}" for name in names)
    schema = f"pair array<struct<{fields_ddl}, _seal: string>>, damage string"

    def unwrap(parsed: Column) -> Column:
        checksum_matches = F.get(parsed["pair"], 1)["_seal"] == checksum
        return F.when(
            parsed["damage"].isNull() & checksum_matches, F.get(parsed["pair"], 0)
        )

    return _bind_once(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)


def parse_json_variant_fields(text: Column, names: Collection[str]) -> Column:
    """Parse variant fields with :func:`parse_json_fields`, tolerating nested duplicate keys.

    A variant cannot hold an object with duplicate keys. Such input falls back to parsing every
    object as a flat array of keys and values, which preserves the types of all other fields.
    """

    def flatten_segment(segment: Column) -> Column:
        return F.when(segment.startswith('"'), segment).otherwise(
            F.translate(segment, "{}:", "[],")
        )

    def extract_last_values(reversed_items: Column) -> Column:
        def build_struct(keys: Column) -> Column:
            positions = {
                name: F.array_position(keys, name).cast("int")
                for name in (*names, "_seal")
            }
            return F.struct(
                *(
                    F.get(reversed_items, pos - 2).alias(name)
                    for name, pos in positions.items()
                )
            )

        keys = F.transform(
            reversed_items, lambda x, i: F.when(i % 2 == 1, x.try_cast("string"))
        )
        return _bind_once(keys, build_struct)

    segments = F.regexp_extract_all(text, F.lit(_JSON_SEGMENT_PATTERN), 0)
    items = F.from_json(
        F.array_join(F.transform(segments, flatten_segment), ""), "array<variant>"
    )
    is_object = parse_json_fields(text, names, "string").isNotNull()
    fallback = F.when(is_object, _bind_once(F.reverse(items), extract_last_values))
    return F.coalesce(parse_json_fields(text, names, "variant"), fallback)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, binding it to a lambda variable to avoid re-evaluation."""
    return F.get(F.transform(F.array(value), func), 0)
