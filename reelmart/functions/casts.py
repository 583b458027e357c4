"""SQL expressions that strictly cast CSV strings to their declared types. Values that don't fit exactly are invalid."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

from reelmart.functions.sql_text import identifier, literal, literals

# Tokens treated as null in non-string columns.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

_INTEGER_PATTERN = literal(r"\A[+-]?\d++(\.0*+)?\z")
_DECIMAL_PATTERN = literal(r"\A[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z")
_DATE_PATTERN = literal(r"\A(?!0000)\d{4}-\d\d-\d\d\z")


def strict_cast(expr: str, field: StructField) -> str:
    """Build SQL that casts a string expression to the field's type and aliases it to the field's name.

    An invalid value fails the query. Valid values of string fields are left unchanged.
    """
    if isinstance(field.dataType, StringType):
        return f"validate_utf8({expr}) AS {identifier(field.name)}"
    error_prefix = literal(
        f"{field.name} must be {field.dataType.simpleString()} but is: "
    )
    null_or_fail = f"if({expr} NOT IN ({literals(NULL_TOKENS)}), raise_error({error_prefix} || {expr}), NULL)"
    return f"coalesce({parse_value(expr, field.dataType)}, {null_or_fail}) AS {identifier(field.name)}"


def is_bad_value(expr: str, data_type: DataType) -> str:
    """Build a SQL predicate for values that cannot be cast losslessly. For strings, only invalid UTF-8 matches."""
    if isinstance(data_type, StringType):
        return f"NOT is_valid_utf8({expr})"
    return f"({expr} NOT IN ({literals(NULL_TOKENS)}) AND {parse_value(expr, data_type)} IS NULL)"


def parse_value(expr: str, data_type: DataType) -> str:
    """Build SQL that parses a string expression as `data_type`, yielding null for null tokens and invalid values.

    String types pass through unchanged. Spark's built-in casts are both too strict (`90.0` is not an integer) and too
    lenient (` 7 `, `1f` and `2020-1` are accepted), so a regex validates the format and the cast only checks the range.
    """
    if isinstance(data_type, StringType):
        return expr
    sql_type = data_type.simpleString()
    if isinstance(data_type, IntegralType):
        return f"if({expr} RLIKE {_INTEGER_PATTERN}, try_cast(substring_index({expr}, '.', 1) AS {sql_type}), NULL)"
    cast_expr = f"try_cast({expr} AS {sql_type})"
    if isinstance(data_type, (FloatType, DoubleType)):
        return f"if({expr} RLIKE {_DECIMAL_PATTERN} AND abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
    if isinstance(data_type, DateType):
        return f"if({expr} RLIKE {_DATE_PATTERN}, {cast_expr}, NULL)"
    raise TypeError(f"no CSV conversion for {sql_type}")
