"""Tests and splits of JSON text."""

from __future__ import annotations

import json
import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole strings, and the braces that open and close objects.
_TOKENS = re.compile(r'"(?:[^"\\]++|\\.)*+"|[{}]', re.DOTALL)
_BETWEEN = re.compile(r"[\s,]*+")


# What from_json takes beyond the JSON standard.
_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
_END = "end of text"
# Numbers outside strings, each with all that stands between it and the one before.
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def parse_object(value: Column, fields: str = "") -> Column:
    """The ``fields`` (names and types as in SQL) of a text that is one complete JSON object, else NULL.

    The reader stops at the end of the first value it finds.  So the text is read as an array element
    followed by a mark: both are there only if the text is exactly one value.  A field of another
    type is NULL.  Everything is read in one pass.
    """
    element = ", ".join(filter(None, (fields, f"`{_END}`: boolean")))
    marked = F.concat(F.lit("["), value, F.lit(f', {{"{_END}": true}}]'))
    elements = F.from_json(marked, f"array<struct<{element}>>", _STRICT)
    whole = lambda e: (F.size(e) == 2) & F.get(e, F.lit(1))[_END]
    return F.get(F.transform(F.array(elements), lambda e: F.when(whole(e), F.get(e, F.lit(0)))), F.lit(0))


def is_json_object(value: Column) -> Column:
    """True when the text is one complete JSON object and nothing else (never NULL)."""
    return parse_object(value).isNotNull()


def numbers_as_text(value: Column) -> Column:
    """JSON text with every number in quotes, which keeps its digits as they are."""
    return F.regexp_replace(value, _NUMBER, '$1"$2"')


class JoinedObjects(NamedTuple):
    """Objects of a comma-joined text, and how much text was left out."""

    records: list[str]
    skipped: int  # complete but damaged objects and other text between objects
    cut_off: bool  # the text ends inside an object


def _refuse(constant: str) -> None:
    raise ValueError(constant)


def _is_valid(text: str) -> bool:
    try:
        json.loads(text, parse_constant=_refuse)
    except RecursionError:
        return True  # balanced, and too deep for the parser
    except ValueError:
        return False
    return True


def split_joined_objects(text: str) -> JoinedObjects:
    """Split ``{...},{...},`` into its top-level objects, nested to any depth.

    Braces inside strings don't count.  An object that is not valid JSON is left out and
    the next one is read; an object that never closes ends the text.
    """
    records, skipped, depth, start, done = [], 0, 0, 0, 0
    for token in _TOKENS.finditer(text):
        if token[0] == "{":
            if not depth:
                start = token.start()
                skipped += _BETWEEN.fullmatch(text, done, start) is None
            depth += 1
        elif token[0] == "}" and depth:
            depth -= 1
            if not depth:
                done = token.end()
                if _is_valid(text[start:done]):
                    records.append(text[start:done])
                else:
                    skipped += 1
    if not depth:
        skipped += _BETWEEN.fullmatch(text, done) is None
    return JoinedObjects(records, skipped, depth > 0)
