"""Models that Python workers keep between tasks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_held: dict[Hashable, Any] = {}


def held_model(key: Hashable, build: Callable[[], Any]) -> Any:
    """The model of this key, built once and kept until the worker needs another one.

    Workers outlive the jobs that started them, so models and their caches
    would otherwise pile up in a session that runs several operators. Models
    refer to themselves through their caches, so only a collection frees them.
    """
    if key not in _held:
        _held.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        _held[key] = build()
    return _held[key]
