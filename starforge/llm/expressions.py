"""Spark SQL expression builders for processing text in near-linear time, regardless of the number of matches."""

from collections.abc import Mapping


def quoted(text: str) -> str:
    """Return `text` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(bindings: Mapping[str, str], body: str) -> str:
    """Wrap `body` in let bindings that are each evaluated once. A binding may reference earlier ones.

    A column alias is not enough: Catalyst may inline it into a lambda, where it is re-evaluated for every element.
    """
    for name, value in reversed(list(bindings.items())):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def running(values: str, combine: str = "{} + {}") -> str:
    """Return SQL for the prefix sums, or another associative scan, of an array of non-negative ints.

    The scan doubles its stride on each pass, because appending to an accumulator would copy it for every element.
    """
    step = combine.format(
        "own", "coalesce(get(reached, place - shiftleft(1, pass)), 0)"
    )
    passes = "sequence(0, int(log2(greatest(size(terms), 1))))"
    scan = f"aggregate({passes}, terms, (reached, pass) -> transform(reached, (own, place) -> {step}))"
    return let({"terms": values}, scan)


def code_points(text: str) -> str:
    """Return SQL that encodes `text` as fixed-width UTF-32, so that `cut` can slice it without scanning."""
    return f"encode({text}, 'UTF-32')"


def cut(encoded: str, start: str, stop: str) -> str:
    """Return SQL that decodes the zero-based range [`start`, `stop`) of a `code_points` value."""
    # The decoder strips one leading byte-order mark, so prepend one to preserve any that belongs to the text.
    return f"decode(concat(X'0000FEFF', substring({encoded}, 4 * ({start}) + 1, 4 * ({stop} - ({start})))), 'UTF-32')"
