"""A plain-Python validator of extract lines, written independently of the Spark one."""

from __future__ import annotations

import re

from staylens.schema import BOOKING_FIELDS, EXTRACT_HEADER

_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN")
_RANGE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def split(line: str) -> list[str]:
    """Fields between the commas outside double quotes, without the quotes that enclose them."""
    fields, quoted = [""], False
    for c in line:
        if c == "," and not quoted:
            fields.append("")
            continue
        quoted ^= c == '"'
        fields[-1] += c
    return [unquote(field) for field in fields]


def unquote(field: str) -> str:
    if not field.startswith('"'):
        return field
    body, rest = re.fullmatch(r'"((?:[^"]|"")*)(?:"(.*))?', field, re.DOTALL).groups()
    return body.replace('""', '"') + (rest or "")


def convert(text: str, kind: str):
    """(ok, value) for one field."""
    if kind == "string":
        return True, (text if text != "" else None)
    t = text.strip(" ")
    if t in ("", "NA", "NULL"):
        return True, None
    if kind in ("int", "bigint"):
        if not _INT.fullmatch(t):
            return False, None
        v = int(t)
        lo, hi = _RANGE[kind]
        return (lo <= v <= hi), (v if lo <= v <= hi else None)
    if not _DEC.fullmatch(t):
        return False, None
    return True, float(t)


def classify(line_number: int, line: str):
    """('skipped'|'valid'|'rejected', detail) for one line."""
    text = line
    if line_number == 1 and text.startswith("﻿"):
        text = text[1:]
    if text.endswith("\r"):
        text = text[:-1]
    if text.strip(" ") == "" or text == EXTRACT_HEADER:
        return "skipped", text
    fields = split(text)
    if len(fields) != len(BOOKING_FIELDS):
        return "rejected", ("field_count", None, text)
    row = []
    for (name, dtype), f in zip(BOOKING_FIELDS, fields):
        ok, v = convert(f, dtype.simpleString())
        if not ok:
            return "rejected", ("bad_value", name, text)
        row.append(v)
    return "valid", tuple(row)
