"""Schemas of the person table, append compatibility and CSV-safe encodings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ADDRESS_TYPE = T.StructType(
    [
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postcode", T.StringType()),
    ]
)

# The person table: the ten data fields of the newest writer schema, then the
# lineage of each record (the landed file and the record's position in it).
PERSON_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("email", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("address", ADDRESS_TYPE),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("file_id", T.LongType()),
        T.StructField("record_pos", T.LongType()),
    ]
)
PERSON_COLUMNS = [f.name for f in PERSON_SCHEMA.fields]
LINEAGE_COLUMNS = ("file_id", "record_pos")

# The result schema of an extract: every field as text.
ALL_STRING_RESULT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
    ]
)

EXTRACT_COLUMNS = ("id", "first_name", "last_name")


def apply_schema(df: DataFrame, schema: T.StructType = ALL_STRING_RESULT) -> DataFrame:
    """The columns of ``schema``, in its order, converted to its types.

    Columns are matched by name; a conversion that is not allowed (text to a
    number, say) fails rather than producing nulls.
    """
    return df.select(*schema.fieldNames()).to(schema)


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType)) for f in dt.fields]
        )
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType))
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType))
    return dt


# Conversions that keep every value exactly.
_WIDENINGS = {
    (T.IntegerType(), T.LongType()),
    (T.ShortType(), T.IntegerType()),
    (T.ShortType(), T.LongType()),
    (T.ByteType(), T.ShortType()),
    (T.ByteType(), T.IntegerType()),
    (T.ByteType(), T.LongType()),
    (T.FloatType(), T.DoubleType()),
    (T.IntegerType(), T.DoubleType()),
    (T.DateType(), T.TimestampType()),
}


def is_lossless(source: T.DataType, target: T.DataType) -> bool:
    """Whether every value of ``source`` converts to ``target`` unchanged."""
    s, t = _strip_nullability(source), _strip_nullability(target)
    return s == t or (s, t) in _WIDENINGS


class SchemaMismatch(ValueError):
    """An append would drop, narrow or invent a column."""


def check_append(
    incoming: T.StructType, table: T.StructType, *, allow_new_columns: bool = False
) -> list[T.StructField]:
    """Check that ``incoming`` can be appended to ``table`` by column name.

    Returns the incoming fields the table lacks (only when ``allow_new_columns``).
    Raises ``SchemaMismatch`` on a narrowing type change or an unknown column.
    """
    table_types = {f.name: f.dataType for f in table.fields}
    new_fields = []
    problems = []
    for field in incoming.fields:
        if field.name not in table_types:
            if allow_new_columns:
                new_fields.append(field)
            else:
                problems.append(f"unknown column {field.name}")
        elif not is_lossless(field.dataType, table_types[field.name]):
            problems.append(
                f"column {field.name}: {field.dataType.simpleString()} does not fit "
                f"{table_types[field.name].simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return new_fields


def common_type(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The type that holds every value of both types unchanged, or None."""
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return merge_fields([a, b])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        element = common_type(a.elementType, b.elementType)
        return element and T.ArrayType(element)
    if isinstance(a, T.MapType) and isinstance(b, T.MapType):
        key, value = common_type(a.keyType, b.keyType), common_type(a.valueType, b.valueType)
        return key and value and T.MapType(key, value)
    if isinstance(a, T.NullType) or is_lossless(a, b):
        return b
    return a if isinstance(b, T.NullType) or is_lossless(b, a) else None


def merge_fields(schemas: Sequence[T.StructType]) -> T.StructType:
    """One schema with every field of all; the order of ``schemas`` does not matter.

    A field that is missing somewhere, or may be null, is nullable.  Fields come in order of
    their place in a schema, then of their name.  Raises ``SchemaMismatch`` if
    no type holds all values of a field.
    """
    places: dict[str, int] = {}
    types: dict[str, list[T.DataType]] = {}
    for schema in schemas:
        for place, field in enumerate(schema.fields):
            places[field.name] = max(place, places.get(field.name, 0))
            if field.dataType not in types.setdefault(field.name, []):
                types[field.name].append(field.dataType)
    merged = []
    for name in sorted(places, key=lambda name: (places[name], name)):
        kinds = sorted(types[name], key=lambda kind: kind.simpleString())
        # From narrow to wide, whatever order the schemas came in.
        kinds.sort(key=lambda kind: sum(is_lossless(other, kind) for other in kinds))
        kind: T.DataType | None = kinds[0]
        for other in kinds[1:]:
            kind = kind and common_type(kind, other)
        if kind is None:
            raise SchemaMismatch(f"column {name}: no type holds {' and '.join(k.simpleString() for k in kinds)}")
        merged.append(T.StructField(name, kind))
    return T.StructType(merged)


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns of ``schema`` in its order; absent columns are null."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema.fields
        ]
    )


def csv_safe(df: DataFrame) -> DataFrame:
    """Columns CSV can hold: nested values as JSON text, binary as base64."""
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            c = F.to_json(c)
        elif isinstance(f.dataType, T.BinaryType):
            c = F.base64(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def csv_text_schema(schema: T.StructType) -> T.StructType:
    """The schema CSV text is parsed with before nested values are restored."""
    return T.StructType(
        [
            T.StructField(
                f.name,
                T.StringType()
                if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType, T.BinaryType))
                else f.dataType,
            )
            for f in schema.fields
        ]
    )


def from_csv_safe(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Undo ``csv_safe``: parse JSON text back to nested values, base64 to binary."""
    cols: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            c = F.from_json(c, f.dataType)
        elif isinstance(f.dataType, T.BinaryType):
            c = F.unbase64(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def type_name(dt: T.DataType) -> str:
    """Spark's SQL name of a type, e.g. ``bigint`` or ``array<string>``."""
    return dt.simpleString()
