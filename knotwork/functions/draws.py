"""SQL expressions for deterministic pseudorandom values derived from a seed and a key.

Results do not depend on task retries, partitioning or input order.
"""

UNIFORM_BITS = 53


def random_bits(seed: int, *keys: str) -> str:
    return f"xxhash64({int(seed)}L, {', '.join(keys)})"


def random_below(bound: str | int, seed: int, *keys: str) -> str:
    """Generate a random integer in `[0, bound)`."""
    return f"pmod({random_bits(seed, *keys)}, {bound})"


def random_fraction(seed: int, *keys: str) -> str:
    """Generate a random double in `[0, 1)`."""
    return f"(shiftrightunsigned({random_bits(seed, *keys)}, {64 - UNIFORM_BITS}) / {2**UNIFORM_BITS}D)"


def random_positions(size: str, sample_size: str, seed: int, *keys: str) -> str:
    """Uniformly sample up to `sample_size` indices in `[0, size)` without replacement. Both sizes must be positive.

    Uses Floyd's algorithm, whose cost depends on `sample_size` rather than `size`.
    """
    random_index = random_below("top + 1", seed, *keys, "top")
    sample = f"""aggregate(
        sequence(bigint({size} - {sample_size}), bigint({size} - 1)), CAST(array() AS array<bigint>),
        (taken, top) -> array_append(taken, if(array_contains(taken, {random_index}), top, {random_index})))"""
    return f"if({size} <= {sample_size}, sequence(0L, bigint({size} - 1)), {sample})"
