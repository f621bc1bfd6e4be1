"""Strict JSON parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_FIELDS = "map<string, string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def parse_json_object(text: Column, schema: str = TEXT_FIELDS) -> Column:
    """Parse `text` with a map or struct `schema`, returning null unless it is exactly one complete JSON object.

    `from_json` ignores anything after the first value and returns partial results for malformed input. The text is
    therefore wrapped in an envelope whose trailing checksum (`seal`) is only parsed if there is no extra content.
    """
    checksum = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"content":['),
        text,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        envelope,
        f"content array<{schema}>, seal bigint, rejected string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_content(record: Column) -> Column:
        is_valid = (
            record.rejected.isNull()
            & (record.seal == checksum)
            & (F.size(record.content) == 1)
        )
        return F.when(is_valid, record.content[0])

    return F.transform(F.array(parsed), extract_content)[0]


def field(fields: Column, key: Column | str) -> Column:
    """Look up `key` in a parsed JSON object, using the last value if the key is duplicated."""
    position = F.array_position(F.reverse(F.map_keys(fields)), key).cast("int")
    return F.get(F.reverse(F.map_values(fields)), position - 1)


def json_string(value: Column) -> Column:
    """Return a variant as a string if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Return a variant as a double if it is a JSON number, otherwise null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
