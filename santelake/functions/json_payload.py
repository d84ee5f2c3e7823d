"""JSON payloads: strict validation, repeated-key detection, building objects.

Spark's own JSON readers are lenient (they accept trailing text after a
document and cannot report repeated keys), so validation runs in a small
Arrow-batched helper over the text column; everything else about payloads
stays in JVM expressions.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the tasks that use it, so Python workers need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INVALID = "invalid_json"
REPEATED = "repeated_key"

PAYLOAD_CHECK = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("normalized", T.StringType()),
    T.StructField("plain", T.StringType()),
])

#: One JSON token with the white space before it.  Strings hold no raw control characters.
_TOKEN = re.compile(r'''[ \t\n\r]*(?:([{}\[\],:])|("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")'''
                    r'''|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null))''')
#: Deeper values are beyond what Spark's JSON reader is sure to take.
_PLAIN_DEPTH = 100


def _fits_long(number: str) -> bool:
    digits = number.lstrip("-")
    return digits.isdigit() and len(digits) < 20 and -2 ** 63 <= int(number) < 2 ** 63


def _without(text: str, cuts: list[tuple[int, int, str]]) -> str:
    """``text`` with each span replaced; spans inside an earlier one fall away with it."""
    parts, at = [], 0
    for start, end, instead in sorted(cuts, key=lambda cut: (cut[0], -cut[1])):
        if start >= at:
            parts += [text[at:start], instead]
            at = end
    return "".join(parts) + text[at:]


def inspect_payload(text: str | None) -> tuple[str | None, str | None, str | None]:
    """(status, normalized, plain) for one payload.

    status is None for a valid document without repeated keys, ``repeated_key``
    for a valid one where some object repeats a key, ``invalid_json``
    otherwise.  normalized is the text as it stands, less the earlier members of
    repeated keys.  plain is for field extraction: very deep values and numbers
    that are no 64-bit integers give way to 0.5.  Both are None when invalid.

    The text is read token by token with a stack of its own, so neither the
    size of a number nor the depth of nesting matters.
    """
    if text is None:
        return None, None, None
    replaced: list[tuple[list[int], int]] = []
    hard: list[tuple[int, int, str]] = []
    # Per open container: its closing mark, where it began, and for objects each
    # key's latest member and where every member starts.
    stack: list[tuple[str, int, dict[str, int], list[int]]] = []
    expected, at = "value", 0
    while at < len(text):
        token = _TOKEN.match(text, at)
        if not token:
            break
        mark, string, scalar = token.groups()
        start, at = token.start(token.lastindex), token.end()
        if expected in ("key", "key or end") and string:
            _, _, latest, starts = stack[-1]
            key = json.loads(string)
            starts.append(start)
            if key in latest:
                replaced.append((starts, latest[key]))
            latest[key] = len(starts) - 1
            expected = ":"
        elif expected == ":" and mark == ":":
            expected = "value"
        elif expected in ("value", "value or end") and (string or scalar or mark in ("{", "[")):
            if mark:
                stack.append(("}" if mark == "{" else "]", start, {}, []))
                expected = "key or end" if mark == "{" else "value or end"
                continue
            if scalar and scalar not in ("true", "false", "null") and not _fits_long(scalar):
                hard.append((start, at, "0.5"))
            expected = ", or end"
        elif mark == "," and expected == ", or end" and stack:
            expected = "key" if stack[-1][0] == "}" else "value"
        elif stack and mark == stack[-1][0] and expected in (", or end", "key or end", "value or end"):
            began = stack.pop()[1]
            if len(stack) == _PLAIN_DEPTH:
                hard.append((began, at, "0.5"))
            expected = ", or end"
        else:
            return INVALID, None, None
    if stack or expected != ", or end" or text[at:].strip(" \t\n\r"):
        return INVALID, None, None
    # A replaced member ends where the next one starts.
    repeated = [(starts[i], starts[i + 1], "") for starts, i in replaced]
    return (REPEATED if repeated else None), _without(text, repeated), _without(text, repeated + hard)


@F.pandas_udf(PAYLOAD_CHECK)
def check_payload(texts: pd.Series) -> pd.DataFrame:
    """Vectorized ``inspect_payload`` over a string column."""
    out = [inspect_payload(t) if isinstance(t, str) else (None, None, None) for t in texts]
    return pd.DataFrame(out, columns=["status", "normalized", "plain"])


def json_object(**fields: Column) -> Column:
    """A JSON object with the given keys, NULL values kept as JSON null."""
    return F.to_json(F.struct(*[value.alias(key) for key, value in fields.items()]),
                     {"ignoreNullFields": "false"})


def variant_field(variant: Column, path: str, kind: str) -> Column:
    """A field of a parsed payload, NULL unless it has the JSON type ``kind``.

    kind is ``integer`` (a whole number that fits in 64 bits) or ``string``.
    """
    value = F.try_variant_get(variant, path, "variant")
    shape = F.schema_of_variant(value)
    if kind == "integer":
        return F.when(shape == "BIGINT", F.try_variant_get(variant, path, "bigint"))
    if kind == "string":
        return F.when(shape == "STRING", F.try_variant_get(variant, path, "string"))
    raise ValueError(kind)
