"""Track a job's function calls and inject failures."""

from collections import Counter
from types import ModuleType


def count_calls(
    monkeypatch, module: ModuleType, *names: str, failures: int = 0
) -> Counter:
    """Patch the named functions in `module` to count calls. The first `failures` calls to each raise OSError."""
    call_counts = Counter()

    def wrap_with_counter(name, function):
        def wrapper(*args):
            call_counts[name] += 1
            if call_counts[name] <= failures:
                raise OSError("made-up failure")
            return function(*args)

        return wrapper

    for name in names:
        monkeypatch.setattr(
            module, name, wrap_with_counter(name, getattr(module, name))
        )
    return call_counts
