"""Type and width checks for values written to declared columns.

A check is a boolean column that is true when a non-null value would not fit
its declared column.  Guards turn a failed check into a job failure inside the
very column that is written, so the optimizer cannot prune the check away.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.schemas import Column as Spec


def does_not_fit(value: Column, spec: Spec) -> Column:
    """True when a non-null value violates the column's type or width."""
    if spec.width is not None:
        return F.coalesce(F.char_length(value.cast("string")) > spec.width, F.lit(False))
    if isinstance(spec.dtype, (T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return value.isNotNull() & value.try_cast(spec.dtype).isNull()
    return F.lit(False)


def conformed(value: Column, spec: Spec, table: str) -> Column:
    """Cast a value to its declared type, failing the job when it does not fit."""
    target = spec.dtype
    checked = F.when(
        does_not_fit(value, spec),
        F.raise_error(F.lit(f"{table}.{spec.name}: value does not fit {target.simpleString()}"
                            + (f"({spec.width})" if spec.width else ""))),
    )
    cast = value if isinstance(target, T.StringType) else value.cast(target)
    return checked.otherwise(cast).cast(target).alias(spec.name)


def required(value: Column, table: str, name: str) -> Column:
    """Pass a value through, failing the job on a null."""
    return F.coalesce(value, F.raise_error(F.lit(f"{table}.{name}: null in a required column")))


def unchecked(value: Column, table: str, name: str) -> Column:
    """Pass every value through, for callers that set rows with nulls aside themselves."""
    return value
