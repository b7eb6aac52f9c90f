"""Whitened principal components of embeddings, from the exact characteristic polynomial of their scatter.

Entries are rounded down to integers, so the scatter matrix is one of integers and its
characteristic polynomial is exact: tasks find it modulo different primes, and Chinese remaindering
joins the parts. All its roots are real, which makes counting those above a value exact too. The
largest ones are enclosed to far more digits than a double has, and inverse iteration with as many
digits gives their eigenvectors. Only matrices of the vectors' dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmart.llm.components import checkpointed

#: An entry c becomes floor(SCALE * c); a constant added to all entries would change no result.
SCALE = 64
COMPONENTS = 16
#: A vector with an entry beyond this is left out like one with an infinite entry.
LARGEST_ENTRY = 2.0**31

#: Entries are split into parts of this many bits, so that sums of products of _BLOCK rows are exact in a double.
_PART_BITS, _BLOCK = 19, 2**14
#: Roots and eigenvectors are computed with this many binary digits after the point.
_ROOT_BITS, _VECTOR_BITS = 96, 320

_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
_NAMES = [x.split()[0] for x in _RESULT.split(", ")]


@dataclass(frozen=True)
class Whitening:
    """Turns integer vectors into whitened components."""

    count: int
    sums: list[int]
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - np.array([x / self.count for x in self.sums])
        return centred @ self.vectors / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """The exact sum of (count * x - sums)^2 over the dimensions; None beyond 64 bits."""
        largest = self.count * int(np.abs(vectors).max(initial=0)) + max(map(abs, self.sums))
        exact = np.int64 if largest**2 * len(self.sums) < 2**63 else object
        scaled = vectors.astype(exact) * self.count - np.array(self.sums, exact)
        return [x if x < 2**63 else None for x in (scaled * scaled).sum(1).tolist()]


def whitened_components(embeddings: DataFrame) -> DataFrame:
    """Each vector along the main directions of all, scaled to unit variance and without correlation.

    `embeddings` needs `vec_id` (long) and `embedding` (array of numbers); other columns don't
    matter. Vectors that are null, empty, or hold a null, an infinite entry or one beyond
    LARGEST_ENTRY are left out, and so are those of another length than most have (the longest of
    equally frequent ones). Mean and covariance count each distinct integer vector once. One row
    per vector and component, repeated rows included: `vec_id`, `component` (from 1, by falling
    variance, at most COMPONENTS), `n` (distinct vectors), `deviation` (exact squared distance
    from the mean, times n squared; null beyond 64 bits), `whitened`, `explained` (the component's
    share of the whole variance) and `identity_error` (the largest difference between the
    covariance of `whitened` and the identity matrix). Directions without variance are no
    components, so an empty table and one of equal vectors give no rows.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("size(embedding) > 0")
    rows = rows.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST_ENTRY)))
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    dimensions = lengths.length if lengths else 1
    rows = rows.where(F.size("embedding") == dimensions)
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(SCALE * x).cast("long")).alias("vector"))
    distinct = checkpointed(rows.select("vector").distinct())
    model = _fitted(distinct, dimensions)
    components = len(model.variances) if model else 0
    if not components:
        return embeddings.sparkSession.createDataFrame([], _RESULT)
    shared = embeddings.sparkSession.sparkContext.broadcast(model)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components + 1))
        for batch in batches:
            whitened = np.insert(shared.value.whitened(_matrix(batch.column("vector"))), 0, 1.0, axis=1)
            total += whitened.T @ whitened
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    cells = distinct.mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").toPandas()
    means = cells["total"].to_numpy().reshape(components + 1, -1) / model.count
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    identity_error = float(np.abs(covariance - np.eye(components)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            deviations = pa.array(shared.value.deviations(vectors), pa.int64())
            for begin in range(0, len(batch), _BLOCK):
                whitened = shared.value.whitened(vectors[begin : begin + _BLOCK])
                row = pa.array(np.repeat(np.arange(begin, begin + len(whitened)), components))
                number = np.tile(np.arange(components, dtype=np.int32), len(whitened))
                columns = [batch.column("vec_id").take(row), pa.array(number + 1), pa.repeat(shared.value.count, len(row)), deviations.take(row)]
                columns += [pa.array(whitened.ravel()), pa.array(shared.value.explained[number]), pa.repeat(identity_error, len(row))]
                yield pa.RecordBatch.from_arrays(columns, _NAMES)

    return rows.mapInArrow(project, _RESULT)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _fitted(distinct: DataFrame, dimensions: int) -> Whitening | None:
    """The components of the vectors in the column `vector`; None without any vector."""
    moments = _moments(distinct, dimensions)
    count, sums = moments[0][0], moments[0][1:]
    if not count:
        return None
    scatter = [[count * x - a * b for x, b in zip(row[1:], sums, strict=True)] for a, row in zip(sums, moments[1:], strict=True)]
    roots = largest_roots(characteristic_polynomial(distinct, scatter), COMPONENTS)
    vectors, variances = [np.zeros((dimensions, 0))], []
    for root, copies in roots:
        vectors.append(null_space(scatter, root, copies))
        variances += [root / (count * count << _ROOT_BITS)] * copies
    variances = np.array(variances[:COMPONENTS])
    trace = sum(scatter[k][k] for k in range(dimensions)) / count**2
    return Whitening(count, sums, np.hstack(vectors)[:, :COMPONENTS], variances, variances / trace if trace else variances)


def _moments(distinct: DataFrame, dimensions: int) -> list[list[int]]:
    """Exact sums of the products of any two entries, each vector with a 1 before its first entry."""
    size = dimensions + 1
    first, second = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, middle, high = np.zeros((3, size, size), np.int64)
        for batch in batches:
            vectors = np.insert(_matrix(batch.column("vector")), 0, 1, axis=1)
            for begin in range(0, len(vectors), _BLOCK):
                part = vectors[begin : begin + _BLOCK]
                upper = (part + 2 ** (_PART_BITS - 1)) >> _PART_BITS
                lower = (part - (upper << _PART_BITS)).astype(np.float64)
                low += (lower.T @ lower).astype(np.int64)
                if upper.any():
                    upper = upper.astype(np.float64)
                    mixed = (lower.T @ upper).astype(np.int64)
                    middle += mixed + mixed.T
                    high += (upper.T @ upper).astype(np.int64)
        columns = [np.arange(len(first)), *(x[first, second] for x in (low, middle, high))]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["cell", "low", "middle", "high"])

    sums = [F.sum(F.col(x).cast("decimal(20,0)")).alias(x) for x in ("low", "middle", "high")]
    cells = distinct.mapInArrow(products, "cell long, low long, middle long, high long").groupBy("cell").agg(*sums)
    moments = [[0] * size for _ in range(size)]
    for cell, low, middle, high in cells.collect():
        i, j = first[cell], second[cell]
        moments[i][j] = moments[j][i] = int(low) + (int(middle) << _PART_BITS) + (int(high) << 2 * _PART_BITS)
    return moments


def characteristic_polynomial(frame: DataFrame, matrix: list[list[int]]) -> list[int]:
    """The exact coefficients of det(x - matrix), the leading one first, for a matrix without negative eigenvalues.

    Tasks of the frame's session compute it modulo one prime each.
    """
    size = len(matrix)
    # The coefficients' magnitudes add up to the product of all (1 + eigenvalue), at most this.
    bound = 2 * (2 + sum(matrix[k][k] for k in range(size)) // size) ** size
    primes, candidate = [], 2**31
    while prod(primes) <= bound:
        candidate = next(x for x in range(candidate - 1 - candidate % 2, 0, -2) if _is_prime(x))
        primes.append(candidate)

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prime in batch.column("prime").to_pylist():
                residues = np.array([[x % prime for x in row] for row in matrix], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([prime]), pa.array([polynomial_modulo(residues, prime).tolist()])], ["prime", "coefficients"])

    session = frame.sparkSession
    table = session.range(0, len(primes), 1, min(len(primes), session.sparkContext.defaultParallelism))
    table = table.select(F.get(F.array(*map(F.lit, primes)), F.col("id").cast("int")).cast("long").alias("prime"))
    found, modulus = [0] * (size + 1), prod(primes)
    for prime, coefficients in table.mapInArrow(remainders, "prime long, coefficients array<long>").collect():
        others = modulus // prime
        factor = others * pow(others, -1, prime)
        found = [x + factor * y for x, y in zip(found, coefficients, strict=True)]
    return [(x + modulus // 2) % modulus - modulus // 2 for x in found]


def _is_prime(number: int) -> bool:
    """The Miller-Rabin test with bases that settle it for all odd numbers between 61 and 2^32."""
    odd, halvings = number - 1, 0
    while odd % 2 == 0:
        odd, halvings = odd // 2, halvings + 1
    for base in (2, 7, 61):
        power = pow(base, odd, number)
        if power not in (1, number - 1) and all(pow(power, 2**k, number) != number - 1 for k in range(1, halvings)):
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """The coefficients of det(x - matrix) modulo a prime below 2^31, the leading one first.

    Steps that keep the characteristic polynomial turn the matrix into a Hessenberg matrix, whose
    leading blocks give the polynomial by a recurrence.
    """
    h, size = matrix.copy(), len(matrix)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k]) + k + 1
        if not len(below):
            continue
        h[[k + 1, below[0]]] = h[[below[0], k + 1]]
        h[:, [k + 1, below[0]]] = h[:, [below[0], k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - np.outer(factors, h[k + 1]) % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % prime).sum(1)) % prime
    blocks = np.zeros((size + 1, size + 1), np.int64)  # row k: the polynomial of the first k rows and columns, lowest power first
    blocks[0, 0] = 1
    for k in range(size):
        blocks[k + 1, 1:] = blocks[k, :-1]
        factors, below = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            factors[i] = h[i, k] * below % prime
            below = below * int(h[i, i - 1]) % prime if i else 0
        blocks[k + 1] = (blocks[k + 1] - (factors[:, None] * blocks[: k + 1] % prime).sum(0)) % prime
    return blocks[size, ::-1]


def largest_roots(coefficients: list[int], count: int) -> list[tuple[int, int]]:
    """The largest positive roots of a polynomial that has real roots only, as (root, how many times).

    At least `count` roots are given, if there are so many, with _ROOT_BITS digits after the point.
    """
    # With its roots 2^_ROOT_BITS times as large, a root's digits are those of a whole number.
    scaled = [x << _ROOT_BITS * k for k, x in enumerate(coefficients)]
    top = 1 << max(1, max(abs(x) for x in scaled[1:]).bit_length() // max(1, len(scaled) - 1) + 1) if len(scaled) > 1 else 1
    while _roots_above(scaled, top):
        top *= 2
    found, open_ranges = [], [(0, top, _roots_above(scaled, 0), 0)]
    while open_ranges and sum(copies for _, copies in found) < count:
        low, high, above_low, above_high = open_ranges.pop()
        if above_low == above_high:
            continue
        if high - low == 1:
            found.append((high, above_low - above_high))
        elif above_low - above_high == 1:
            found.append((_single_root(scaled, low, high), 1))
        else:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            open_ranges += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def _roots_above(coefficients: list[int], value: int) -> int:
    """How many roots are larger, by Descartes' rule of signs, which is exact if all roots are real."""
    shifted = list(coefficients)
    for last in range(len(shifted) - 1, 0, -1):
        for k in range(1, last + 1):
            shifted[k] += value * shifted[k - 1]
    signs = [x > 0 for x in shifted if x]
    return sum(a != b for a, b in zip(signs[:-1], signs[1:], strict=True))


def _single_root(coefficients: list[int], low: int, high: int) -> int:
    """The only root above `low` and up to `high`, rounded up."""

    def sign(value: int) -> int:
        total = 0
        for x in coefficients:
            total = total * value + x
        return (total > 0) - (total < 0)

    at_high = sign(high)
    while at_high and high - low > 1:
        middle = (low + high) // 2
        here = sign(middle)
        if here in (0, at_high):
            high, at_high = middle, here
        else:
            low = middle
    return high


def null_space(matrix: list[list[int]], root: int, copies: int) -> np.ndarray:
    """Unit eigenvectors of an eigenvalue of the symmetric matrix, which it has `copies` times, as columns.

    One step of inverse iteration with whole numbers as fixed-point fractions: the eigenvalue is
    known to so many digits that the step leaves nothing of other directions in a double.
    """
    size = len(matrix)
    bits = _VECTOR_BITS - max(1, max(abs(x) for row in matrix for x in row).bit_length())
    rows = np.array([[x << bits for x in row] for row in matrix], object)
    start = np.random.default_rng(5).integers(-(2**31), 2**31, (size, copies)).astype(object)
    rows[np.arange(size), np.arange(size)] -= root << bits - _ROOT_BITS
    rows = np.hstack([rows, start << _VECTOR_BITS - 32])
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1
        if k + 1 < size:
            factors = (rows[k + 1 :, k] << _VECTOR_BITS) // rows[k, k]
            rows[k + 1 :, k + 1 :] -= np.outer(factors, rows[k, k + 1 :]) >> _VECTOR_BITS
    solved = rows[:, size:]
    for k in range(size - 1, -1, -1):
        solved[k] = ((solved[k] - (rows[k, k + 1 : size] @ solved[k + 1 :] >> _VECTOR_BITS if k + 1 < size else 0)) << _VECTOR_BITS) // rows[k, k]
    surplus = max(0, max(abs(x) for x in solved.ravel()).bit_length() - 64)
    return np.linalg.qr((solved >> surplus).astype(np.float64))[0]
