"""A plain-Python judge of order JSON text, used as a brute-force check.

It follows the same rules as the Spark judge: one candidate per object or
array element, every present non-null order value of its kind, at least one
order key present.  A repeated key counts with its last value.  Non-standard
constants (NaN) are invalid JSON.
"""

from __future__ import annotations

import json
import re

FIELDS = [
    ("latitude", "double"),
    ("longitude", "double"),
    ("Date", "string"),
    ("customer_id", "bigint"),
    ("employee_id", "bigint"),
    ("quantity_products", "bigint"),
    ("order_id", "string"),
]
_WS = " \t\n\r\x0b\x0c"
_PLAIN_INT = re.compile(r"[+-]?[0-9]+")
_PLAIN_DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def _reject_constant(name):
    raise ValueError(name)


def _value(x, typ, lenient):
    """(ok, typed value) for one present value."""
    if x is None:
        return True, None
    if typ == "string":
        return isinstance(x, str), x if isinstance(x, str) else None
    if isinstance(x, bool):
        return False, None
    if typ == "double":
        if isinstance(x, (int, float)):
            return True, float(x)
        if lenient and isinstance(x, str) and _PLAIN_DEC.fullmatch(x.strip(_WS)):
            return True, float(x.strip(_WS))
        return False, None
    if isinstance(x, int):
        ok = -(2**63) <= x < 2**63
        return ok, x if ok else None
    if lenient and isinstance(x, str) and _PLAIN_INT.fullmatch(x.strip(_WS)):
        v = int(x.strip(_WS))
        ok = -(2**63) <= v < 2**63
        return ok, v if ok else None
    return False, None


def judge(text: str, lenient: bool = False):
    """List of order dicts if accepted, else None."""
    t = text.strip(_WS)
    if not t:
        return None
    try:
        v = json.loads(t, parse_constant=_reject_constant)
    except ValueError:
        return None
    if isinstance(v, dict):
        cands = [v]
    elif isinstance(v, list):
        cands = v
    else:
        return None
    if not cands:
        return None
    out = []
    for c in cands:
        if not isinstance(c, dict):
            return None
        row, present = {}, False
        for name, typ in FIELDS:
            x = c.get(name)
            ok, val = _value(x, typ, lenient)
            if not ok:
                return None
            present = present or x is not None
            row[name] = val
        if not present:
            return None
        out.append(row)
    return out
