"""Typed access to the ``event_params`` list of key/value structs.

The list stays an array of structs (not a map) so a repeated key can be
detected instead of failing a map build.  Lookups use positional array
functions on the list's key and value arrays: no explode, no join and no
lambda, so they run inside whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = ("string_value", "int_value")


def _params(params: Column | str) -> Column:
    return F.col(params) if isinstance(params, str) else params


def key_count(params: Column | str, key: str) -> Column:
    """How many entries of the list carry ``key`` (0 for a NULL list)."""
    keys = _params(params)["key"]
    return F.coalesce(F.size(keys) - F.size(F.array_remove(keys, F.lit(key))), F.lit(0))


def event_param(params: Column | str, key: str, slot: str, on_repeat: str = "fail") -> Column:
    """One typed slot of the parameter named exactly ``key``, else NULL.

    The lookup is positional (``array_position`` on the key array, then ``get``
    on the slot array), so it stays in generated code with no lambda.
    ``on_repeat="fail"`` raises when the key occurs twice in one event, since
    there is no right value to choose; ``"first"`` takes the first occurrence.
    """
    if slot not in SLOTS:
        raise ValueError(f"slot must be one of {SLOTS}, not {slot!r}")
    params = _params(params)
    position = F.array_position(params["key"], F.lit(key))
    value = F.get(params["value"][slot], (position - 1).cast("int"))
    if on_repeat == "first":
        return value
    if on_repeat != "fail":
        raise ValueError("on_repeat must be 'fail' or 'first'")
    return F.when(
        key_count(params, key) > 1, F.raise_error(F.lit(f"event parameter '{key}' occurs more than once"))
    ).otherwise(value)


def event_param_text(params: Column | str, key: str, on_repeat: str = "fail") -> Column:
    """The string slot of ``key`` if set, else its integer slot as decimal text."""
    return F.coalesce(
        event_param(params, key, "string_value", on_repeat),
        event_param(params, key, "int_value", on_repeat).cast("string"),
    )


def has_repeated_key(params: Column | str) -> Column:
    """True when some key occurs more than once in the list (NULL list: false)."""
    keys = _params(params)["key"]
    return F.coalesce(F.size(F.array_distinct(keys)) < F.size(keys), F.lit(False))


def has_int_param(params: Column | str, key: str) -> Column:
    """True when some entry named ``key`` carries a non-NULL integer slot."""
    params = _params(params)
    found = F.exists(params, lambda p: (p["key"] == F.lit(key)) & p["value"]["int_value"].isNotNull())
    return F.coalesce(found, F.lit(False))
