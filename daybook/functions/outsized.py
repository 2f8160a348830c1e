"""Fallback parser for the rare JSON payloads that exceed Spark's parser limits.

Spark's parser fails on a thousand levels of nesting, a thousand-digit number or a very long field
name, even inside a field that is not selected.
"""

import json
import re
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Payloads shorter than this cannot hit any of Spark's parser limits.
MIN_PARSER_LIMIT = 1000

_STRINGS_AND_BRACKETS = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[][{}])', re.DOTALL)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_flat_json(text: str) -> object:
    """Parse shallow JSON, using 0.5 as a placeholder for floats and integers over 20 characters."""
    return json.loads(
        text,
        parse_int=lambda digits: int(digits) if len(digits) <= 20 else 0.5,
        parse_float=lambda _: 0.5,
        parse_constant=_reject_json_constant,
    )


def _prune_payload(payload: str, fields: Sequence[str]) -> str | None:
    """Keep only ``fields``, validating each nested array or object and replacing it with ``[]``."""
    stack: list[list[str]] = [[]]
    try:
        for token in _STRINGS_AND_BRACKETS.split(payload):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                _parse_flat_json("".join(stack.pop()))
                stack[-1].append("[]")
        document = _parse_flat_json(
            "".join(token for level in stack[:3] for token in level)
        )
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    return json.dumps({name: document[name] for name in fields if name in document})


def prune_json_object(payload: Column, fields: Sequence[str]) -> Column:
    """Prune a JSON object to ``fields``. Return null if ``payload`` is not exactly one object."""

    @arrow_udf("string")
    def prune_batch(payloads: pa.Array) -> pa.Array:
        texts = payloads.to_numpy(zero_copy_only=False)
        return pa.array(
            [text and _prune_payload(text, fields) for text in texts], pa.string()
        )

    return prune_batch(make_valid_utf8(payload))
