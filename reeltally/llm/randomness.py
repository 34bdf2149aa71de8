"""Statistical tests for whether a token could have been drawn at random from its alphabet."""

import math
import re
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

_ALPHANUMERIC = digits + ascii_uppercase + ascii_lowercase

# Maps each encoding to its (token regex, alphabet), ordered from most to least restrictive.
# Base32 and base36 tokens must contain a digit, or any long single-case word would match.
ENCODINGS = {
    "decimal": (r"[0-9]+", digits),
    "hex": (r"[0-9a-f]+", digits + "abcdef"),
    "upper hex": (r"[0-9A-F]+", digits + "ABCDEF"),
    "base32": (r"(?=.*\d)[2-7A-Z]+", "234567" + ascii_uppercase),
    "upper base36": (r"(?=.*\d)[0-9A-Z]+", digits + ascii_uppercase),
    "base36": (r"(?=.*\d)[0-9a-z]+", digits + ascii_lowercase),
    "base62": (r"[0-9A-Za-z]+", _ALPHANUMERIC),
    "base64": (r"[0-9A-Za-z+/]+", "+/" + _ALPHANUMERIC),
    "base64url": (r"[0-9A-Za-z_-]+", "-_" + _ALPHANUMERIC),
    "mixed": (r"[0-9A-Za-z+/_-]+", "+/-_" + _ALPHANUMERIC),
}

# Adjacent symbols are binned so that each chi-squared cell has about this expected count.
_EXPECTED_PER_CELL = 4

_MIN_P_VALUE = 1e-300


def infer_encoding(token: str) -> str:
    """Return the most restrictive encoding in `ENCODINGS` that matches the token."""
    return next(
        name for name, (pattern, _) in ENCODINGS.items() if re.fullmatch(pattern, token)
    )


def randomness_p_value(token: str) -> float:
    """Combine the three tests' p-values using Fisher's method. Structured tokens score near 0."""
    _, alphabet = ENCODINGS[infer_encoding(token)]
    values = [alphabet.index(char) for char in token]
    tests = (uniformity_test, runs_test, serial_correlation_test)
    p_values = [max(test(values, len(alphabet)), _MIN_P_VALUE) for test in tests]
    return chi_squared_tail(-2 * sum(map(math.log, p_values)), 2 * len(tests))


def uniformity_test(values: list[int], symbols: int) -> float:
    """Return the p-value of Pearson's chi-squared test for uniformity over the alphabet."""
    num_cells = min(symbols, max(len(values) // _EXPECTED_PER_CELL, 2))
    observed = Counter(value * num_cells // symbols for value in values)
    cell_widths = Counter(symbol * num_cells // symbols for symbol in range(symbols))
    expected = {
        cell: len(values) * width / symbols for cell, width in cell_widths.items()
    }
    statistic = sum(
        (observed[cell] - count) ** 2 / count for cell, count in expected.items()
    )
    return chi_squared_tail(statistic, num_cells - 1)


def runs_test(values: list[int], symbols: int) -> float:
    """Return the p-value for the number of transitions between the two halves of the alphabet."""
    transitions = sum(
        (2 * a < symbols) != (2 * b < symbols) for a, b in pairwise(values)
    )
    num_pairs = max(len(values) - 1, 1)
    return _two_sided_p_value((2 * transitions - num_pairs) / math.sqrt(num_pairs))


def serial_correlation_test(values: list[int], symbols: int) -> float:
    """Return the p-value for lag-1 autocorrelation of the characters' alphabet indices."""
    mean = (symbols - 1) / 2
    variance = (symbols**2 - 1) / 12
    product_sum = sum((a - mean) * (b - mean) for a, b in pairwise(values))
    return _two_sided_p_value(
        product_sum / variance / math.sqrt(max(len(values) - 1, 1))
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability with `dof` degrees of freedom."""
    half_stat = statistic / 2
    if half_stat <= 0:
        return 1.0
    exponents = (dof / 2 - n for n in range(1, dof // 2 + 1))
    series = sum(
        math.exp(n * math.log(half_stat) - half_stat - math.lgamma(n + 1))
        for n in exponents
    )
    return min(series + dof % 2 * math.erfc(math.sqrt(half_stat)), 1.0)


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
