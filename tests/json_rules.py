"""A plain-Python reading of the JSON loading rules, used to check the Spark loaders."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal

from tunestar.schemas import TableSpec
from pyspark.sql import types as T

_BLANK = re.compile(r"[ \t\n\x0b\f\r]*")


class Bad(Exception):
    pass


def _pairs(pairs):
    seen = {}
    for k, v in pairs:
        if k in seen:
            raise Bad("duplicate key")
        seen[k] = v
    return seen


def _constant(name):
    raise Bad(name)


def classify(text: str, spec: TableSpec):
    """'blank', 'bad' or a dict of typed values (text values of numbers in text
    columns are given as None: their spelling is not checked here)."""
    if _BLANK.fullmatch(text):
        return "blank"
    try:
        obj = json.loads(text, object_pairs_hook=_pairs, parse_float=Decimal, parse_constant=_constant)
    except (ValueError, Bad):
        return "bad"
    if not isinstance(obj, dict):
        return "bad"
    out = {}
    for c in spec.columns:
        v = obj.get(c.name)
        if v is None:
            out[c.name] = None
            continue
        if isinstance(c.dtype, T.StringType):
            if isinstance(v, str):
                if len(v) > c.width:
                    return "bad"
                out[c.name] = v
            else:
                out[c.name] = None
            continue
        if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
            return "bad"
        d = Decimal(v)
        if isinstance(c.dtype, (T.ShortType, T.LongType)):
            if d != d.to_integral_value():
                return "bad"
            lo, hi = (-32768, 32767) if isinstance(c.dtype, T.ShortType) else (-(2**63), 2**63 - 1)
            if not lo <= d <= hi:
                return "bad"
            out[c.name] = int(d)
        else:
            q = d.quantize(Decimal(1).scaleb(-c.dtype.scale), rounding=ROUND_HALF_UP)
            if abs(q) >= Decimal(10) ** (c.dtype.precision - c.dtype.scale):
                return "bad"
            out[c.name] = q
    return out
