"""Pandas functions that run inside Spark tasks.

They are shipped with the task by value (``register_pickle_by_value``), so
executors need pandas but not this package installed.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle

APPLIED = "applied"
IGNORED = "ignored_unknown"
REJECTED = "rejected_value"


def float_word(word: str) -> float:
    """Refuse ``NaN`` and ``Infinity``, which Python reads but JSON does not have."""
    raise ValueError(word)


def json_object_status(params: pd.Series) -> pd.Series:
    """``ok`` for null or a flat JSON object of numbers, strings and booleans, else ``bad_json``."""

    def check(text):
        if text is None:
            return "ok"
        try:
            value = json.loads(text.strip(), parse_constant=float_word)
        except ValueError:
            return "bad_json"
        if not isinstance(value, dict):
            return "bad_json"
        flat = all(isinstance(v, (bool, int, float, str)) for v in value.values())
        return "ok" if flat else "bad_json"

    return params.map(check)


def judged_params(known: dict[str, Callable], params: dict) -> list[tuple[str, str, str]]:
    """Say, per override, whether it is applied, ignored as unknown or rejected.

    ``known`` has the converter of every parameter: ``1`` is accepted for a double,
    ``5.0`` for an integer, ``False`` for a boolean; ``5.5`` for an integer or
    ``"four"`` for a number is rejected.
    """
    out = []
    for key, value in params.items():
        if key not in known:
            out.append((key, IGNORED, "no such parameter"))
            continue
        try:
            known[key](value)
            out.append((key, APPLIED, repr(value)))
        except (TypeError, ValueError) as exc:
            out.append((key, REJECTED, str(exc).splitlines()[0][:200]))
    return out


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["json_object_status"]))
