"""Fault injection helpers."""

from collections.abc import Callable
from itertools import count


def fail_after(max_calls: int, func: Callable) -> Callable:
    """Wrap `func` to raise `OSError` on every call after the first `max_calls`."""
    call_counter = count()

    def wrapper(*args):
        if next(call_counter) >= max_calls:
            raise OSError("planned crash")
        return func(*args)

    return wrapper
