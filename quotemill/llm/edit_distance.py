"""Spark SQL expressions for string edit distance. An edit inserts, deletes or substitutes one code point."""

from __future__ import annotations

from quotemill.functions.sql import literal

# Characters counted in the histogram: the twenty most frequent English letters, the digits, space and full stop.
HISTOGRAM_CHARS = "etaoinshrdlcumwfgypb0123456789 ."


def _let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``. The value is evaluated once, however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def char_histogram(text: str) -> str:
    """Build SQL that packs the count of each of `HISTOGRAM_CHARS` in ``text`` into a bigint.

    Counts are stored modulo 4 in Gray code, so changing a count by one flips exactly one bit.
    """
    counts = (
        f"octet_length({text}) - octet_length(replace({text}, {literal(char)}))"
        for char in HISTOGRAM_CHARS
    )
    packed = " | ".join(
        f"shiftleft(bigint(({count}) & 3), {2 * i})" for i, count in enumerate(counts)
    )
    return _let(
        "packed",
        packed,
        f"packed ^ (shiftrightunsigned(packed, 1) & {0x5555555555555555}L)",
    )


def passes_histogram_filter(
    left: str, right: str, length_diff: str, max_edits: int
) -> str:
    """Build a predicate on two histograms that is false only if their strings are more than ``max_edits`` apart.

    A substitution flips at most two bits. An insertion or deletion flips at most one, and at least ``length_diff``
    of the edits must be insertions or deletions.
    """
    return f"{length_diff} <= {max_edits} AND bit_count({left} ^ {right}) <= {2 * max_edits} - {length_diff}"


def common_affix_length(side: str, first: str, second: str, max_length: str) -> str:
    """Build a binary search for the common prefix (``left``) or suffix (``right``) length, up to ``max_length``."""
    next_length = "found + shiftleft(1, step)"
    is_match = f"{next_length} <= {max_length} AND {side}({first}, {next_length}) = {side}({second}, {next_length})"
    return f"aggregate(sequence(int(log2({max_length} + 1)), 0), 0, (found, step) -> IF({is_match}, {next_length}, found))"


def _banded_distance(row_chars: str, column_chars: str, max_edits: int) -> str:
    """Build SQL for Myers's bit-vector algorithm on a diagonal band (Hyyrö, 2003), given two character arrays.

    Bit ``t`` represents row ``column + t - max_edits`` of the distance matrix. ``rises`` and ``falls`` mark cells with
    a vertical delta of +1 and -1, and ``level`` marks those with a diagonal delta of 0. The distance is tracked along
    the diagonal that ends in the last cell. It never decreases there, so evaluation short-circuits past ``max_edits``.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    upper_mask = (1 << max_edits) - 1
    length_diff = f"(size({row_chars}) - size({column_chars}))"
    match_mask = " | ".join(
        f"IF(get({row_chars}, place + {bit - max_edits}) = {column_chars}[place], {1 << bit}L, 0L)"
        for bit in range(2 * max_edits + 1)
    )
    diagonal_zero = _let(
        "hits",
        match_mask,
        f"((((hits & s.rises) + s.rises) ^ s.rises) | hits | s.falls) & {band_mask}L",
    )
    horizontal_positive = "(s.falls | ~(level | s.rises))"
    shifted_diagonal = "shiftright(level, 1)"
    next_state = (
        f"struct(((level & s.rises) | ~({shifted_diagonal} | {horizontal_positive})) & {band_mask}L AS rises, {shifted_diagonal} & {horizontal_positive} AS falls,"
        f" s.distance + 1 - bit_get(level, {max_edits} + {length_diff}) AS distance)"
    )
    initial_state = f"struct({band_mask - upper_mask}L AS rises, {upper_mask}L AS falls, abs({length_diff}) AS distance)"
    step = (
        f"IF(s.distance > {max_edits}, s, {_let('level', diagonal_zero, next_state)})"
    )
    return f"aggregate(transform({column_chars}, (letter, place) -> place), {initial_state}, (s, place) -> {step}).distance"


def edit_distance(first: str, second: str, max_edits: int) -> str:
    """Build SQL for the Levenshtein distance between two non-null columns, capped at ``max_edits + 1``.

    The common prefix and suffix are stripped first, which leaves little to compare for most similar strings.
    """
    if not 0 <= max_edits <= 30:
        raise ValueError("the band fits one word only for 0 to 30 edits")

    def strip_affixes(text: str) -> str:
        return f"array_remove(split(substr({text}, head + 1, length({text}) - head - tail), ''), '')"

    bindings = {
        "shorter": f"least(length({first}), length({second}))",
        "head": common_affix_length("left", first, second, "shorter"),
        "tail": common_affix_length("right", first, second, "shorter - head"),
        "down": strip_affixes(first),
        "across": strip_affixes(second),
    }
    distance = _banded_distance("down", "across", max_edits)
    for name, value in reversed(bindings.items()):
        distance = _let(name, value, distance)
    return f"least({distance}, {max_edits + 1})"
