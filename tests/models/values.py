"""Reference helpers for names and JSON values, built on Python's standard JSON parser."""

import json
import re
from dataclasses import dataclass
from datetime import datetime, timedelta
from fractions import Fraction
from math import floor


@dataclass(frozen=True)
class Number:
    """A JSON number that preserves its source text."""

    text: str


def spell(value, **dump_options):
    """Serialize ``value`` to JSON, preserving the source text of every :class:`Number`."""
    text = json.dumps(
        value, default=lambda number: f"<number {number.text}>", **dump_options
    )
    return re.sub('"<number (.*?)>"', r"\1", text)


def fold(text):
    return None if text is None else text.lower().rstrip(" ")


def names_equal(left, right):
    return left is not None and fold(left) == fold(right)


def name_order(text):
    return (text is not None, fold(text) or "", text or "")


def join_names(names):
    sorted_names = sorted((name for name in names if name is not None), key=name_order)
    return ", ".join(sorted_names) if sorted_names else None


def deduplicate(items, key):
    first_by_key = {}
    for item in items:
        first_by_key.setdefault(key(item), item)
    return list(first_by_key.values())


def group_by(items, key):
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def strip_whitespace(body):
    return None if body is None else body.strip(" \t\n\f\r")


def parse(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(
            strip_whitespace(body) or "",
            parse_constant=reject_constant,
            parse_float=Number,
            parse_int=Number,
        )
    except ValueError:
        return None
    return document if isinstance(document, dict | list) else None


def get_path(value, path):
    for key in path.split(".") if path else ():
        value = value.get(key) if isinstance(value, dict) else None
    return value


def scalar(value, path=""):
    value = get_path(value, path)
    if isinstance(value, str):
        return value
    return spell(value) if isinstance(value, bool | int | Number) else None


def get_json_fragment(value, path="", null_for=()):
    value = get_path(value, path)
    if not isinstance(value, dict | list) or value in null_for:
        return None
    return spell(value, separators=(",", ":"), ensure_ascii=False)


def coalesce(*values):
    return next((value for value in values if value is not None), None)


def resolve_scalar(value, path):
    return coalesce(scalar(value, path), scalar(value, f"{path}.value"))


def integer(value, path=""):
    text = scalar(value, path)
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    return int(text) if -(2**31) <= int(text) < 2**31 else None


def boolean(value, path):
    return {"true": True, "false": False}.get(scalar(value, path))


def elements(value, path):
    value = get_path(value, path)
    return value if isinstance(value, list) else []


def get_members(value, path):
    value = get_path(value, path)
    return list(value.items()) if isinstance(value, dict) else []


def parse_iso_timestamp(text):
    match = re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(\.\d+)?Z?", text or "")
    try:
        base_time = datetime.strptime(match[1] if match else "", "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return base_time + timedelta(
        milliseconds=floor(Fraction(match[2] or "0") * 1000 + Fraction(1, 2))
    )
