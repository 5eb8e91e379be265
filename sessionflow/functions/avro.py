"""Avro binary encoding as Spark column expressions, and the topic framing.

A framed message is byte 0, the 4-byte big-endian schema id, then the Avro body.
Strings are a zigzag varint byte length followed by UTF-8; ints and longs are
zigzag varints; doubles are 8 bytes IEEE little-endian; record fields follow
schema order. Everything here runs in the JVM.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_VARINT_BYTES = 10


def _hex_byte(value: Column) -> Column:
    return F.lpad(F.hex(value), 2, "0")


def varint(value: Column) -> Column:
    """Zigzag varint of a long, as binary."""
    n = value.cast("long")
    z = F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))
    groups = []
    for k in range(_MAX_VARINT_BYTES):
        last = k == _MAX_VARINT_BYTES - 1
        rest = F.lit(0) if last else F.shiftrightunsigned(z, 7 * (k + 1))
        low = F.shiftrightunsigned(z, 7 * k).bitwiseAND(F.lit(0x7F))
        byte = F.when(rest != 0, low.bitwiseOR(F.lit(0x80))).otherwise(low)
        needed = F.lit(True) if k == 0 else (F.shiftrightunsigned(z, 7 * k) != 0)
        groups.append(F.when(needed, _hex_byte(byte)).otherwise(F.lit("")))
    return F.unhex(F.concat(*groups))


def avro_string(value: Column) -> Column:
    data = F.encode(value.cast("string"), "UTF-8")
    return F.concat(varint(F.octet_length(data)), data)


def avro_double(value: Column) -> Column:
    """IEEE 754 bits of a double, little-endian."""
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), value.cast("double")).cast("long")
    swapped = F.reflect(F.lit("java.lang.Long"), F.lit("reverseBytes"), bits).cast("long")
    return F.unhex(F.lpad(F.hex(swapped), 16, "0"))


def avro_boolean(value: Column) -> Column:
    return F.when(value, F.unhex(F.lit("01"))).otherwise(F.unhex(F.lit("00")))


def big_endian(value: Column, width: int) -> Column:
    """A non-negative integer as ``width`` big-endian bytes."""
    return F.unhex(F.lpad(F.hex(value.cast("long")), 2 * width, "0"))


_ENCODERS = {
    "string": avro_string,
    "int": varint,
    "long": varint,
    "double": avro_double,
    "boolean": avro_boolean,
}


def encode_record(schema_json: str, values: dict[str, Column]) -> Column:
    """The Avro body of a flat record schema, taking each field from ``values``."""
    schema = json.loads(schema_json)
    parts = []
    for field in schema["fields"]:
        kind = field["type"]
        if kind not in _ENCODERS:
            raise ValueError(f"field {field['name']}: type {kind} is not supported")
        parts.append(_ENCODERS[kind](values[field["name"]]))
    return F.concat(*parts)


def frame(schema_id: int, body: Column) -> Column:
    """Magic byte 0 and the big-endian schema id in front of an Avro body."""
    header = F.unhex(F.lit("00" + format(schema_id, "08x")))
    return F.concat(header, body)
