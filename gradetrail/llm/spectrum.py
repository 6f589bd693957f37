"""Compute the leading eigenpairs of a small symmetric matrix by spectrum slicing.

By Sylvester's law of inertia, the number of positive pivots in the LDL' factorisation of
A - shift * I equals the number of eigenvalues of A above the shift. Bisection on that count
isolates each eigenvalue, Rayleigh quotient iteration converges to it, and two more counts verify
its rank (Parlett, The Symmetric Eigenvalue Problem, chapters 3 and 4).
"""

from contextlib import suppress

import numpy as np

_EPSILON = float(np.finfo(float).eps)
_MAX_ITERATIONS = 100

# When an estimate leaves its interval, bisect further and perturb the vector so that it has a
# component in every direction.
_BISECTIONS_PER_MISS = 16
_RESEED_FACTOR = 1e-3


def _tridiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the diagonal and off-diagonal magnitudes of the Householder tridiagonal form."""
    work = matrix.copy()
    off_diagonal = np.zeros(len(matrix))
    for i in range(1, len(work)):
        reflector = work[i:, i - 1].copy()
        submatrix = work[i:, i:]
        off_diagonal[i] = np.linalg.norm(reflector)
        if off_diagonal[i] > _EPSILON**2:
            reflector[0] += np.copysign(off_diagonal[i], reflector[0])
            reflector /= np.linalg.norm(reflector)
            update = 2 * submatrix @ reflector
            update -= (reflector @ update) * reflector
            submatrix -= np.outer(reflector, update) + np.outer(update, reflector)
    return work.diagonal(), off_diagonal


class Spectrum:
    """Eigensolver for a symmetric matrix whose eigenvalues all lie in [-1, 1].

    A trace-normalised covariance matrix is one example. Each computed value is within `tolerance`
    of the true eigenvalue of the same rank.
    """

    def __init__(self, matrix: np.ndarray):
        self._matrix = matrix
        self._rounding = 2 * _EPSILON * float(np.linalg.norm(matrix))
        self.tolerance = 8 * (len(matrix) + 4) * self._rounding
        # Householder reflections preserve inertia and make each factorisation O(n) and stable.
        diagonal, off_diagonal = _tridiagonalize(matrix)
        self._bands = list(
            zip(diagonal.tolist(), (off_diagonal**2).tolist(), strict=True)
        )

    def count_above(self, shift: float) -> int:
        """Count the eigenvalues above `shift` using the positive pivots of the shifted matrix."""
        pivot, num_positive = 1.0, 0
        for diagonal, off_diagonal_sq in self._bands:
            pivot = (diagonal - shift - off_diagonal_sq / pivot) or -(_EPSILON**4)
            num_positive += pivot > 0
        return num_positive

    def _halved(self, n: int, low: float, high: float) -> tuple[float, float]:
        midpoint = (low + high) / 2
        return (midpoint, high) if self.count_above(midpoint) >= n else (low, midpoint)

    def isolate(self, n: int) -> tuple[float, float]:
        """Bracket the nth largest eigenvalue, excluding all that are numerically distinct from it."""
        low, high = -2.0, 2.0
        while (
            self.count_above(low) - self.count_above(high) > 1
            and high - low > self._rounding
        ):
            low, high = self._halved(n, low, high)
        return low, high

    def is_nth(self, n: int, value: float, reach: float) -> bool:
        """Check by inertia counts that the nth largest eigenvalue is within `reach` of `value`."""
        return self.count_above(value + reach) < n <= self.count_above(value - reach)

    def _inverse_step(
        self, shift: float, vector: np.ndarray, eigenvectors: np.ndarray
    ) -> np.ndarray:
        """Run one step of inverse iteration and orthogonalise against the known `eigenvectors`."""
        identity = np.eye(len(vector))
        while True:
            with suppress(np.linalg.LinAlgError):
                vector = np.linalg.solve(self._matrix - shift * identity, vector)
                break
            shift += self._rounding
        for _ in range(2):
            vector = vector - eigenvectors @ vector @ eigenvectors
            vector /= np.linalg.norm(vector)
        return vector

    def next_pair(self, eigenvectors: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the next largest eigenvalue and a unit eigenvector for it.

        `eigenvectors` holds those already computed, one per row. The Rayleigh quotient is used as
        the next shift while it stays within the eigenvalue's interval. Otherwise the midpoint of a
        narrower interval is used, which prevents convergence to a neighbouring eigenvalue.
        """
        n = len(eigenvectors) + 1
        low, high = self.isolate(n)
        initial_vector = np.random.default_rng(n).normal(size=len(self._matrix))
        shift = (low + high) / 2
        vector = initial_vector
        was_close = False
        # Relax the tolerance gradually so errors do not accumulate across clustered eigenvalues.
        for tolerance in np.geomspace(
            2 * self._rounding, self.tolerance, _MAX_ITERATIONS
        ).tolist():
            vector = self._inverse_step(shift, vector, eigenvectors)
            product = self._matrix @ vector
            value = float(vector @ product)
            residual = np.linalg.norm(product - value * vector)
            is_close = residual <= tolerance and self.is_nth(n, value, tolerance)
            if is_close and was_close:
                return value, vector
            if not (is_close or low + tolerance < value < high - tolerance):
                for _ in range(_BISECTIONS_PER_MISS):
                    low, high = self._halved(n, low, high)
                value = (low + high) / 2
                vector = vector + _RESEED_FACTOR * initial_vector
            # Offset the shift slightly to avoid favouring any eigenvector of a repeated eigenvalue.
            shift = value + self._rounding
            was_close = is_close
        raise np.linalg.LinAlgError(f"eigenvalue {n} was not certified")

    def leading(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return up to `count` leading eigenvalues, largest first, and their eigenvectors as rows.

        Only eigenvalues that are positive beyond numerical error are included. Each eigenvector's
        sign is chosen so that its largest-magnitude entry is positive.
        """
        values = []
        vectors = np.zeros((0, len(self._matrix)))
        for _ in range(min(count, self.count_above(4 * self.tolerance))):
            value, vector = self.next_pair(vectors)
            values.append(value)
            vectors = np.vstack(
                [vectors, vector * np.sign(vector[np.abs(vector).argmax()])]
            )
        return np.minimum.accumulate(values), vectors
