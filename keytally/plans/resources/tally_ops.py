"""Arithmetic shipped to the workers by the jobs that run user code.

The jobs import this file by its own name after ``addPyFile``; workers need
nothing installed beforehand.
"""


def total(values, counts):
    """Exact integer sum of values that occur ``counts`` times each."""
    return sum(v * n for v, n in zip(values.tolist(), counts.tolist()))


def median(values, counts):
    """Middle value, or the mean of the two middle ones, of ascending values that
    occur ``counts`` times each."""
    ends = counts.cumsum()
    size = int(ends[-1])
    low, high = (int(values[ends.searchsorted(place, "right")]) for place in ((size - 1) // 2, size // 2))
    return (low + high) / 2


def add(a, b):
    """Sum of two counts (or of two arrays of counts, elementwise)."""
    return a + b


def xor(a, b):
    """Bitwise exclusive or of two 64-bit integers (or arrays of them)."""
    return a ^ b


def shares(values, counts):
    """For each of the ascending values, the share of all that are no higher."""
    ends = counts.cumsum()
    return [(int(value), int(end) / int(ends[-1])) for value, end in zip(values, ends)]
