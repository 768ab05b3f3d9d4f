"""Plain-Python versions of the parsing rules, written independently of the Spark code,
for brute-force comparison on small inputs."""

from __future__ import annotations

import base64
import binascii
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

BOM = "﻿"


def frame(line: str, first: bool) -> str:
    if first and line.startswith(BOM):
        line = line[1:]
    return line[:-1] if line.endswith("\r") else line


def split_positional(line: str):
    """(fields, reason) under the positional rules: quoted fields with "" or \\" escapes."""
    if line == "":
        return None, "blank"
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None, "open_quote"
                c = line[j]
                if c == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                if c == "\\" and j + 1 < n and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                    continue
                buf.append(c)
                j += 1
            if j < n and line[j] != ",":
                return None, "open_quote"
            fields.append("".join(buf))
            i = j
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None, "open_quote"
            fields.append(line[i:j])
            i = j
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    if len(fields) < 4:
        return None, "too_few_fields"
    return fields[:4], None


def parse_id(text):
    if text is None or text == "":
        return None, False
    if not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None, True
    v = int(text.strip())
    if not -(2 ** 63) <= v < 2 ** 63:
        return None, True
    return v, False


def parse_amount(text):
    if text is None or text == "":
        return None, False
    if not re.fullmatch(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None, True
    try:
        v = Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    if abs(v) >= Decimal(10) ** 16:
        return None, True
    return v, False


def line_status(line: str, first: bool) -> str:
    fields, reason = split_positional(frame(line, first))
    if reason:
        return reason
    if parse_id(fields[0])[1]:
        return "bad_id"
    if parse_amount(fields[3])[1]:
        return "bad_amount"
    return "ok"


def quoted_value(v):
    if v is None:
        return ""
    if not isinstance(v, str):
        return str(v)
    if v == "" or any(c in v for c in ',"\r\n'):
        return '"' + v.replace('"', '""') + '"'
    return v


def record_reason(record):
    """First refusal reason of an insert record, or None when valid."""
    if record is None:
        return "not_json"
    try:
        obj = json.loads(record)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    b = obj.get("booleanField")
    if b is not None and not isinstance(b, bool):
        return "bad_boolean"
    y = obj.get("bytesField")
    if y is not None:
        if not isinstance(y, str) or not re.fullmatch(
                r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", y):
            return "bad_bytes"
        try:
            base64.b64decode(y, validate=True)
        except binascii.Error:
            return "bad_bytes"
    r = obj.get("recordField")
    if r is not None:
        if not isinstance(r, dict) or set(r) - {"stringField"}:
            return "bad_record"
        s = r.get("stringField")
        if s is not None and not isinstance(s, str):
            return "bad_record"
    if set(obj) - {"booleanField", "bytesField", "recordField"}:
        return "unknown_field"
    return None
