"""Lossless union of batches with schema drift.

Spark's union matches names case-insensitively, coerces large integers to lossy doubles, and casts strings to numbers,
which fails on non-numeric values. Here each column gets the narrowest type that holds the values of all batches,
falling back to string. Only schemas are compared, so no data is scanned or shuffled.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from sharetrail.operators.arranging import stack

DRIFT_SCHEMA = "batch string, column_name string, batch_type string, merged_type string, outcome string"

# Maximum decimal digits of each integer type, and the number of digits a double always represents exactly.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_DOUBLE_DIGITS = 15
_DECIMAL_DIGITS = 38


class SchemaDrift(NamedTuple):
    """A column that is ``absent`` from a batch, was ``widened``, or was cast to string due to a type ``conflict``."""

    batch: str
    column_name: str
    batch_type: str | None
    merged_type: str
    outcome: str


@dataclass(frozen=True)
class ReconciledBatches:
    """The unioned ``rows``, tagged with their source ``batch``, and each batch's drift from the merged schema."""

    rows: DataFrame
    drifts: list[SchemaDrift]


def reconcile(batches: Mapping[str, DataFrame]) -> ReconciledBatches:
    """Union one or more named batches by exact column name; see :func:`deduplicate_column_names` for collisions."""
    merged_schema = reduce(widen, (df.schema.toNullable() for df in batches.values()))
    batch_col, *output_names = deduplicate_column_names(["batch", *merged_schema.names])
    aligned_dfs, drifts = [], []
    for batch_name, df in batches.items():
        # Select by position, since column names may differ only in case or contain dots.
        positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
        fields = enumerate(df.schema.toNullable())
        source_fields = {
            field.name: (F.col(f"_{i}"), field.dataType) for i, field in fields
        }
        columns = [F.lit(batch_name).alias(batch_col)]
        for name, field in zip(output_names, merged_schema, strict=True):
            value, dtype = source_fields.get(field.name, (F.lit(None), None))
            columns.append(
                cast_to_widened_type(value, dtype or NullType(), field.dataType).alias(
                    name
                )
            )
            if (batch_type := dtype and dtype.simpleString()) != (
                merged_type := field.dataType.simpleString()
            ):
                outcome = (
                    "conflict"
                    if merged_type == "string" and batch_type != "void"
                    else "widened"
                )
                drifts.append(
                    SchemaDrift(
                        batch_name,
                        name,
                        batch_type,
                        merged_type,
                        outcome if dtype else "absent",
                    )
                )
        aligned_dfs.append(positional_df.select(columns))
    return ReconciledBatches(stack(aligned_dfs), drifts)


def widen(one: DataType, other: DataType) -> DataType:
    """Return the narrowest type that holds all values of both types. Struct fields are merged by name."""
    dtypes = {one, other} - {NullType()} or {one}
    if len(dtypes) == 1:
        return dtypes.pop()
    match one, other:
        case StructType(), StructType():
            field_types = {field.name: field.dataType for field in one}
            field_types |= {
                field.name: widen(
                    field_types.get(field.name, NullType()), field.dataType
                )
                for field in other
            }
            return StructType(
                [StructField(name, dtype) for name, dtype in field_types.items()]
            )
        case ArrayType(), ArrayType():
            return ArrayType(widen(one.elementType, other.elementType))
        case MapType(), MapType():
            return MapType(
                widen(one.keyType, other.keyType), widen(one.valueType, other.valueType)
            )
        case NumericType(), NumericType():
            return _widen_numeric_type(dtypes)
    return (
        TimestampNTZType()
        if dtypes == {DateType(), TimestampNTZType()}
        else StringType()
    )


def cast_to_widened_type(value: Column, source: DataType, target: DataType) -> Column:
    """Cast a column to a type from :func:`widen`. Casts to string encode nested values as JSON and binary as hex."""
    match source, target:
        case _ if source == target:
            return value
        case StructType(), StructType():
            source_fields = {
                field.name: (value[field.name], field.dataType) for field in source
            }
            null_field = F.lit(None), NullType()
            fields = (
                cast_to_widened_type(
                    *source_fields.get(field.name, null_field), field.dataType
                ).alias(field.name)
                for field in target
            )
            return F.when(value.isNotNull(), F.struct(*fields))
        case ArrayType(), ArrayType():
            return F.transform(
                value,
                lambda element: cast_to_widened_type(
                    element, source.elementType, target.elementType
                ),
            )
        case MapType(), MapType():
            with_cast_keys = F.transform_keys(
                value,
                lambda k, _: cast_to_widened_type(k, source.keyType, target.keyType),
            )
            return F.transform_values(
                with_cast_keys,
                lambda _, v: cast_to_widened_type(
                    v, source.valueType, target.valueType
                ),
            )
        case StructType() | ArrayType() | MapType(), _:
            return F.to_json(value)
        case BinaryType(), _:
            return F.hex(value)
    return value.cast(target)


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Make names unique under Spark's case-insensitive resolution by suffixing repeats with ``_2``, ``_3``, etc."""
    names, assigned_names = list(names), {}
    original_names = {name.lower() for name in names}
    for name in names:
        suffixed_names = (
            candidate
            for suffix in count(2)
            if (candidate := f"{name}_{suffix}").lower() not in original_names
        )
        unique_name = next(
            option
            for option in chain([name], suffixed_names)
            if option and option.lower() not in assigned_names
        )
        assigned_names[unique_name.lower()] = unique_name
    return list(assigned_names.values())


def _widen_numeric_type(dtypes: set[DataType]) -> DataType:
    if dtypes <= _INTEGER_DIGITS.keys():
        return max(dtypes, key=_INTEGER_DIGITS.get)
    exact_types = dtypes - {FloatType(), DoubleType()}
    integer_digits = max(
        (
            _INTEGER_DIGITS.get(dtype) or dtype.precision - dtype.scale
            for dtype in exact_types
        ),
        default=0,
    )
    scale = max((getattr(dtype, "scale", 0) for dtype in exact_types), default=0)
    if exact_types != dtypes:
        return (
            DoubleType() if integer_digits + scale <= _DOUBLE_DIGITS else StringType()
        )
    return (
        DecimalType(integer_digits + scale, scale)
        if integer_digits + scale <= _DECIMAL_DIGITS
        else StringType()
    )
