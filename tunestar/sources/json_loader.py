"""Type raw JSON documents into staging rows, JVM-side, and flag bad ones.

A document must be exactly one JSON object.  Spark's ``parse_json`` accepts a
valid prefix and ignores what follows it, so the text is wrapped as
``[<text>,"#end#"]``: the wrap parses only when the text is one complete JSON
value, and the sentinel must come back as the second and last element.

Keys map to columns by exact, case-sensitive name; a missing key or JSON null
gives null and other keys are ignored.  A value is bad when a number is wanted
but something else is given, an integer column gets a fraction, a number does
not fit its smallint or decimal column after rounding half up, or a text
exceeds its character limit.  Numbers are accepted in text columns as their
JSON text.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.schemas import TableSpec

_SENTINEL = "#end#"
_NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_WIDE_DECIMAL = "decimal(38,18)"

NOT_ONE_OBJECT = "not exactly one JSON object"


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")


def _typed_field(name: str, dtype: T.DataType, width: int | None):
    """(value, reason) of one column from its extracted ``_x_`` value (text
    for text columns, where JSON null already reads as null; a wide decimal
    for numbers, whose ``_k_`` kind tells numbers from other JSON values)."""
    x = F.col(f"_x_{name}")
    if isinstance(dtype, T.StringType):
        reason = F.when(F.char_length(x) > width, F.lit(f"{name}: longer than {width} characters"))
        return x, reason
    kind = F.col(f"_k_{name}")
    absent = kind.isNull() | (kind == "VOID")
    wrong_kind = ~absent & ~_is_number(kind)
    if isinstance(dtype, (T.ShortType, T.IntegerType, T.LongType)):
        fitted = x.try_cast(dtype)
        reason = (
            F.when(wrong_kind, F.lit(f"{name}: not a number"))
            .when(~absent & x.isNull(), F.lit(f"{name}: out of range"))
            .when(~absent & (x != F.floor(x)), F.lit(f"{name}: fraction in an integer column"))
            .when(~absent & fitted.isNull(), F.lit(f"{name}: outside {dtype.simpleString()}"))
        )
        return F.when(~absent & ~wrong_kind, fitted), reason
    if isinstance(dtype, T.DecimalType):
        fitted = x.try_cast(dtype)
        reason = (
            F.when(wrong_kind, F.lit(f"{name}: not a number"))
            .when(~absent & fitted.isNull(), F.lit(f"{name}: outside {dtype.simpleString()}"))
        )
        return F.when(~absent & ~wrong_kind, fitted), reason
    raise TypeError(f"unsupported column type {dtype}")


_PATH_KEY = re.compile(r"""\.([^.\[]+)|\['([^']+)'\]|\["([^"]+)"\]""")

_NUMBER_AFTER_KEY = r'((?<!\\)"\s*:\s*)(-?[0-9][0-9.eE+-]*)'


def path_keys(path: str) -> list[str] | None:
    """The keys that a JSON path such as ``$.a['b']`` leads through; null if it uses anything but keys."""
    keys, at = [], 1
    while at < len(path):
        step = _PATH_KEY.match(path, at)
        if step is None:
            return None
        keys.append(step.group(1) or step.group(2) or step.group(3))
        at = step.end()
    return keys or None


def _as_written(text: Column, keys: list[str] | None, value: Column) -> Column:
    """``value``, or the text of the number that the document has in its place (``1.50``, not ``1.5``).

    Spark's JSON functions rewrite numbers, so documents that may hold one under
    the key are read again with all numbers in quotes.  A quote inside a text has a
    backslash before it, so texts stay as they are.  A key can be spelled with
    escapes, so documents with such keys count as well.
    """
    if keys is None:
        return value
    last = keys[-1].replace("\\E", "")
    number = text.rlike(rf'"\Q{last}\E"\s*:\s*-?[0-9]|\\[^"]*"\s*:')
    schema = T.StringType()
    for key in reversed(keys):
        schema = T.StructType([T.StructField(key, schema)])
    found = F.from_json(F.regexp_replace(text, _NUMBER_AFTER_KEY, '$1"$2"'), schema)
    for key in keys:
        found = found.getField(key)
    return F.when(value.rlike("^-?[0-9]") & number, F.coalesce(found, value)).otherwise(value)


def _spread(df: DataFrame) -> DataFrame:
    """Parsing is CPU-bound: give an input with fewer partitions than task
    slots (a few large files) one partition per slot.  Inputs that already
    arrive in many splits are left as they are."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_jsonpaths(document: str) -> list[str]:
    """The path list of a JSONPaths mapping document ``{"jsonpaths": [...]}``."""
    paths = json.loads(document)["jsonpaths"]
    if not isinstance(paths, list) or not all(isinstance(p, str) for p in paths):
        raise ValueError("a JSONPaths document holds a list of path strings under 'jsonpaths'")
    return paths


def parse_documents(df: DataFrame, text_col: str, spec: TableSpec, keep: list[str],
                    paths: list[str] | None = None) -> DataFrame:
    """Parse ``text_col`` of every row into ``spec``'s typed columns.

    By default each column takes the key of the same name.  With ``paths``
    (for example from :func:`read_jsonpaths`) the i-th JSON path fills the
    i-th column instead.

    Returns ``keep`` columns, the typed columns, ``reason`` (null for a good
    document) and ``blank`` (text empty or only white space).  The document
    is parsed once and each key extracted once, in successive projections.
    """
    if paths is not None and len(paths) != len(spec.columns):
        raise ValueError(f"{spec.name} has {len(spec.columns)} columns but {len(paths)} JSON paths were given")
    text = F.col(text_col)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]')))
    parsed = _spread(df).select(*keep, text.alias("_text"), wrapped.alias("_wrapped"))
    w = F.col("_wrapped")
    one_object = (
        w.isNotNull()
        & (F.variant_get(w, "$[1]", "string") == F.lit(_SENTINEL))
        & F.variant_get(w, "$[2]", "variant").isNull()
        & F.schema_of_variant(F.variant_get(w, "$[0]", "variant")).startswith("OBJECT")
    )
    texts = [c for c in spec.columns if isinstance(c.dtype, T.StringType)]
    numbers = [c for c in spec.columns if not isinstance(c.dtype, T.StringType)]
    if paths is None:
        # Text columns are cast straight to strings (a JSON number becomes its
        # text, JSON null becomes null); numeric columns stay variants so their
        # JSON kind can be checked.
        fields = ",".join(f"{c.name}:{'string' if c in texts else 'variant'}" for c in spec.columns)
        objects = parsed.select(
            *keep, "_text",
            F.when(one_object, F.variant_get(w, "$[0]", f"struct<{fields}>")).alias("_obj"),
        )
        extracted = objects.select(
            *keep, "_text", F.col("_obj").isNull().alias("_not_object"),
            *[_as_written(F.col("_text"), [c.name], F.col(f"_obj.{c.name}")).alias(f"_x_{c.name}") for c in texts],
            *[F.col(f"_obj.{c.name}").alias(f"_f_{c.name}") for c in numbers],
        )
    else:
        path_of = dict(zip([c.name for c in spec.columns], paths))
        objects = parsed.select(*keep, "_text", F.when(one_object, F.variant_get(w, "$[0]", "variant")).alias("_obj"))
        extracted = objects.select(
            *keep, "_text", F.col("_obj").isNull().alias("_not_object"),
            *[_as_written(F.col("_text"), path_keys(path_of[c.name]),
                          F.variant_get(F.col("_obj"), path_of[c.name], "string")).alias(f"_x_{c.name}") for c in texts],
            *[F.variant_get(F.col("_obj"), path_of[c.name], "variant").alias(f"_f_{c.name}") for c in numbers],
        )
    kinds = extracted.select(
        *keep, "_text", "_not_object",
        *[F.col(f"_x_{c.name}") for c in texts],
        *[F.schema_of_variant(F.col(f"_f_{c.name}")).alias(f"_k_{c.name}") for c in numbers],
        *[F.try_variant_get(F.col(f"_f_{c.name}"), "$", _WIDE_DECIMAL).alias(f"_x_{c.name}") for c in numbers],
    )
    values, reasons = [], []
    for c in spec.columns:
        v, r = _typed_field(c.name, c.dtype, c.width)
        values.append(v.cast(c.dtype).alias(c.name))
        reasons.append(r)
    blank = F.coalesce(F.col("_text").rlike(r"^\s*$"), F.lit(True))
    reason = F.when(blank, F.lit(None)).when(F.col("_not_object"), F.lit(NOT_ONE_OBJECT)).otherwise(
        F.coalesce(*reasons)
    )
    return kinds.select(*[F.col(c) for c in keep], *values, reason.alias("reason"), blank.alias("blank"))
