"""Independent Spark actions submitted together.

Small independent jobs - four Gold writes from one cube, the checks of three
layers - each spend most of their time in scheduling, not work.  Submitting
them from separate threads lets Spark run their tasks side by side on the
same executors; results are returned in the order given.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_together(actions: dict[str, Callable[[], T]], max_parallel: int = 4) -> dict[str, T]:
    """Run each action in its own thread; the first failure is raised after all have finished."""
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(actions)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in actions.items()}
        return {name: f.result() for name, f in futures.items()}
