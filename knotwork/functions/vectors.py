"""SQL expressions for numbers and for vectors stored in array columns."""

from collections.abc import Callable

# Longer unrolled sums exceed the JVM's method size limit for compilation.
MAX_UNROLLED_LENGTH = 32


def is_finite(number: str) -> str:
    """Check that a number is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"(abs({number}) < double('inf'))"


def is_complete(vector: str, length: int | str) -> str:
    """Check that the vector has exactly `length` elements, all finite. Never returns NULL."""
    all_finite = (
        f"forall({vector}, value -> coalesce({is_finite('double(value)')}, false))"
    )
    return f"coalesce(size({vector}) = {length} AND {all_finite}, false)"


def is_complete_nonzero(vector: str, length: int) -> str:
    """Check that the vector is complete and has a nonzero element. Never returns NULL."""
    return f"({is_complete(vector, length)} AND exists({vector}, value -> value <> 0))"


def zeros(length: int) -> str:
    return f"array_repeat(0D, {length})"


def complete_or_zeros(vector: str, length: int) -> str:
    return f"if({is_complete(vector, length)}, CAST({vector} AS array<double>), {zeros(length)})"


def unrolled_array(length: int, element: Callable[[int], str]) -> str:
    """Build an array with one expression per element, which compiles to straight-line code and allows aggregates."""
    return f"array({', '.join(map(element, range(length)))})"


def dot(left: str, right: str, length: int | None = None) -> str:
    """Compute the dot product. If `length` is given and small, the sum is unrolled into straight-line code."""
    if length and length <= MAX_UNROLLED_LENGTH:
        return f"({' + '.join(f'double({left}[{i}]) * {right}[{i}]' for i in range(length))})"
    return f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (total, term) -> total + term)"


def argmax(vector: str) -> str:
    """Return the zero-based index of the first occurrence of the maximum value."""
    return f"int(array_position({vector}, array_max({vector})) - 1)"


def log_sum_exp(vector: str) -> str:
    """Compute ln(sum(exp(value))), shifting by the maximum so that large logits cannot overflow."""
    shifted = f"_top + ln(aggregate({vector}, 0D, (total, value) -> total + exp(value - _top)))"
    return _let("_top", f"array_max({vector})", shifted)


def softmax(vector: str) -> str:
    return _let(
        "_log_total",
        log_sum_exp(vector),
        f"transform({vector}, logit -> exp(logit - _log_total))",
    )


def _let(name: str, expression: str, body: str) -> str:
    """Bind `expression` to `name` in `body`. Inlining it in a lambda would re-evaluate it for every element."""
    return f"transform(array({expression}), {name} -> {body})[0]"
