"""Fault injection for crashing a job at a chosen point."""

import itertools


class InjectedCrash(Exception):
    pass


def crash_once(monkeypatch, target_class: type, method: str, after_calls: int) -> None:
    """Patch `method` to raise `InjectedCrash` once `after_calls` calls have completed. Later calls run normally."""
    original = getattr(target_class, method)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == after_calls:
            raise InjectedCrash(f"stopped after {after_calls} calls of {method}")
        return result

    monkeypatch.setattr(target_class, method, wrapper)
