"""Wire format for schema-tagged payloads: a zero magic byte, a four-byte big-endian schema ID, then UTF-8 JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicmill.functions.text import decode_utf8

MAGIC_BYTE = b"\x00"
ID_BYTES = 4
TAG_BYTES = len(MAGIC_BYTE) + ID_BYTES


def encode_tagged_payload(schema_id: int, json_text: Column) -> Column:
    """Encode `json_text` as a payload prefixed with the magic byte and schema ID. Null input returns null."""
    return F.concat(
        F.lit(MAGIC_BYTE + schema_id.to_bytes(ID_BYTES, "big")),
        json_text.cast("binary"),
    )


def tag_id(payload: Column) -> Column:
    """Return the payload's schema ID, or null if the tag is missing or truncated."""
    has_tag = (F.length(payload) >= TAG_BYTES) & (
        F.substring(payload, 1, 1) == F.lit(MAGIC_BYTE)
    )
    return F.when(
        has_tag, F.conv(F.hex(F.substring(payload, 2, ID_BYTES)), 16, 10).cast("bigint")
    )


def tag_body(payload: Column) -> Column:
    """Return the text after the tag, or null if it is not valid UTF-8."""
    return decode_utf8(F.substr(payload, F.lit(TAG_BYTES + 1)))
