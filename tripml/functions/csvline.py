"""Parse headerless CSV trip lines by position, entirely with built-in expressions.

Fields split at commas outside double quotes, reading left to right: a quote
opens or closes a quoted stretch, and an unclosed quote runs to the end of the
line. Quotes are then removed. Fields map by position onto the 17 trip columns;
missing trailing fields and empty fields are NULL and extra fields are ignored.
Strings stay as written. Numbers follow a fixed grammar, and a field that does
not fit it is NULL in that field only, so one bad value never loses the record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripml.schema import TRIPS

# Integer fields: optionally signed digits; the 32-bit range is enforced by the cast.
INT_PATTERN = r"^[+-]?[0-9]+$"
# Double fields: decimal or exponent notation, or NaN, with blanks around allowed.
DOUBLE_PATTERN = r"^[ \t]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)[ \t]*$"

N_FIELDS = len(TRIPS.fields)


def unquoted_fields(line) -> Column:
    """Split a line into its fields without their double quotes; an empty line gives one empty field.

    Pieces between quotes lie outside and inside quoted stretches in turn. Once the quotes are
    gone, a quote can mark the commas outside, so the work grows only with the line's length."""
    line = F.col(line) if isinstance(line, str) else line
    pieces = F.transform(F.split(line, '"', -1), lambda p, i: F.when(i % 2 == 0, F.translate(p, ",", '"')).otherwise(p))
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(F.split(F.array_join(pieces, ""), '"', -1))


def parse_int(text: Column) -> Column:
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    return F.when(text.rlike(DOUBLE_PATTERN), F.trim(text, F.lit(" \t")).try_cast("double"))


def _typed(text: Column, dtype: T.DataType) -> Column:
    value = F.when(text != "", text)
    if isinstance(dtype, T.IntegerType):
        return parse_int(value)
    if isinstance(dtype, T.DoubleType):
        return parse_double(value)
    return value


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def typed_columns(fields: Column, schema: T.StructType = TRIPS) -> list:
    """One typed column per schema field, taken by position from an array of texts."""
    return [_typed(_field(fields, i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]


def _kind_code(dtype: T.DataType) -> str:
    if isinstance(dtype, T.IntegerType):
        return "i"
    if isinstance(dtype, T.DoubleType):
        return "d"
    return "s"


def bad_value_count(fields: Column, schema: T.StructType = TRIPS) -> Column:
    """Number of non-empty numeric fields whose text does not parse.

    One pass over the field array with a per-position type code, so the array
    expression appears once however many numeric columns there are."""
    codes = F.array(*[F.lit(_kind_code(f.dataType)) for f in schema.fields])

    def flag(text, i):
        code = F.get(codes, i)
        bad_int = (code == "i") & parse_int(text).isNull()
        bad_double = (code == "d") & parse_double(text).isNull()
        return F.when((text != "") & (bad_int | bad_double), 1).otherwise(0)

    return F.aggregate(F.transform(fields, flag), F.lit(0), lambda acc, x: acc + x)


LINE_KINDS = ["blank", "header", "short", "long", "bad_value", "ok"]


def line_kind(line, fields: Column = None, schema: T.StructType = TRIPS) -> Column:
    """Structural kind of a line: the first of LINE_KINDS that applies."""
    line = F.col(line) if isinstance(line, str) else line
    fields = unquoted_fields(line) if fields is None else fields
    n = F.size(fields)
    width = len(schema.fields)
    return (
        F.when(line == "", "blank")
        .when(F.lower(F.trim(_field(fields, 0))) == "medallion", "header")
        .when(n < width, "short")
        .when(n > width, "long")
        .when(bad_value_count(fields, schema) > 0, "bad_value")
        .otherwise("ok")
    )
