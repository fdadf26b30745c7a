"""Document fingerprints: every word-shingle hash below a fixed fraction of the hash range.

Because the threshold is the same for all documents, fingerprints of parts can be
united into that of the whole, and a short text can be looked up in a long one:
the share of the smaller fingerprint found in the larger estimates containment.
Everything here is a built-in column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: One shingle hash in so many is kept.
SCALE = 4


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for the row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column, k: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``k`` words (cut at white space, lower-cased); a shorter text is one run."""
    words = F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: F.xxhash64(w))

    def rolled(h: Column) -> Column:
        return F.when(F.size(h) < k, F.array(F.xxhash64(h))).otherwise(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(h) - k, F.lit(0))), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(k)])))

    return _with(words, rolled)


def sketch(text: Column, k: int = SHINGLE_WORDS, scale: int = SCALE) -> Column:
    """The sorted distinct shingle hashes below ``1/scale`` of the hash range.

    A text with none below it keeps its smallest hash alone, so no sketch is
    empty.  A null text counts as an empty one.
    """
    return _with(shingle_hashes(text, k), lambda h: _kept(h, scale))


def _limit(scale: int) -> int:
    return -(1 << 63) + (1 << 64) // scale


def _kept(hashes: Column, scale: int) -> Column:
    below = F.filter(hashes, lambda x: x < F.lit(_limit(scale)))
    return _with(below, lambda b: F.when(F.size(b) > 0, F.array_sort(F.array_distinct(b))).otherwise(F.array(F.array_min(hashes))))


def containment(a: Column, b: Column, scale: int = SCALE) -> Column:
    """Estimated share of the smaller text's shingles that the other one has, 0 to 1.

    Null if a sketch has no hash below the threshold, as the other text's sketch
    can't tell whether it has that text's shingles; equal sketches give 1 all the same.
    """
    # A hash above the threshold stands alone in its sketch, so the first one tells.
    known = F.greatest(a[0], b[0]) < F.lit(_limit(scale))
    return F.when(a == b, 1.0).when(known, F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b)))


def merge(a: Column, b: Column, scale: int = SCALE) -> Column:
    """The sketch of two texts taken together."""
    return _with(F.array_union(a, b), lambda h: _kept(h, scale))


def fingerprint(hashes: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
