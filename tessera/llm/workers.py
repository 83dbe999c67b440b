"""What a Python worker keeps in memory from task to task."""

from __future__ import annotations

import gc
from collections.abc import Callable
from typing import Any

_kept: dict[tuple, Any] = {}


def kept_by_worker(make: Callable[..., Any], *arguments: Any) -> Any:
    """``make(*arguments)``, made when first asked for and kept until the worker
    asks for something else. Workers serve the tasks of one step after another,
    so what an earlier step remembered would only take memory from the next."""
    key = (make, *arguments)
    if key not in _kept:
        _kept.clear()
        gc.collect()  # also frees objects that refer to each other
        _kept[key] = make(*arguments)
    return _kept[key]
