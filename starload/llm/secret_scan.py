"""Finding credentials by their form and by their randomness, in built-in functions only.

Everything is an expression on one row, so a scan needs no shuffle and no Python worker.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.corpus import text_or_empty
from starload.operators.relational import alias_columns


@dataclass(frozen=True)
class SecretRule:
    """A known form of secret. A match counts if the given group has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A run of the alphabet is random if some ``window`` of it has ``bits`` per character.

    A shorter run of at ``least`` so many characters is one window. Its threshold shrinks with the
    logarithm of its length, as does the most entropy that it can have.
    """

    kind: str
    alphabet: str
    window: int
    bits: float
    least: int = 16


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# About 99 in 100 random strings of one window's length reach these thresholds.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 20, 3.3),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.6
    ),
)

# Stretches of a candidate that look random but are no secrets.
ALLOW_LIST = (
    # One word; and paths, slugs and names in camel case, whose parts may end in a number.
    r"^(?:[A-Z]?[a-z]+|[A-Z]+)$",
    r"^(?:[/_+-]++|(?:(?:[A-Z]?[a-z]{2,}+)++|[a-z]|[A-Z]++)?+[0-9]{0,8}+(?:[/_+-]|$))++$",
    # UUIDs and integrity digests.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-.*",
    # Placeholders and spelt-out alphabets, with the rest of their word unless that fills a window.
    r"(?i)(?:(?<![a-z0-9])[a-z0-9]{1,19}?)??"
    r"(?:example|placeholder|changeme|redacted|x{6,}+|0?123456789?|01234567"
    rf"|{string.ascii_lowercase}|abcdefgh)(?:[a-z0-9]{{1,19}}+(?![a-z0-9]))?",
)

_SCAN_BLOCK_SIZE = 256


def find_secrets(
    docs: DataFrame,
    *,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """``doc_id``, the ``spans`` of each text's secrets, and the text with those ``redacted``.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, and for a character
    class its highest ``entropy`` in bits. Spans are ordered by start, then as their kinds are
    listed, and those of different kinds may overlap. What a pattern of the ``allow_list`` matches
    in a candidate is not measured, but the rest of it is; the matches of ``rules`` always stay.

    Every row gives one row, whether its id is null or repeated. A null text is empty and has no
    spans, and a very long text or run is scanned whole. An empty table gives no rows, and other
    columns are ignored.
    """
    text = F.col("text")
    found = [_find_rule_spans(text, rule, rank) for rank, rule in enumerate(rules)]
    if classes:
        found.append(_find_entropy_spans(text, classes, allow_list, len(rules)))
    spans = F.transform(
        F.sort_array(F.concat(*found)), lambda span: span.dropFields("rank")
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumn("spans", spans)
        .select("doc_id", "spans", _mask_spans(text, F.col("spans")).alias("redacted"))
    )


def peak_entropy(run: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits per character, among the windows of a run.

    The window slides one character at a time, and keeps the sum of ``n log n`` over the counts of
    its letters. A step changes only the counts of the letters that enter and leave. A run shorter
    than the window is measured whole.
    """
    n_log_n = [n * math.log2(max(n, 1)) for n in range(window + 1)]
    gains = F.lit([more - fewer for fewer, more in pairwise(n_log_n)])

    def slide(state: Column, enters: Column) -> Column:
        held = state["held"]
        staying = F.right(held, F.lit(window - 1))
        is_full = F.length(held) == window

        def gain(letter: Column) -> Column:
            return F.get(
                gains, F.length(staying) - F.length(F.replace(staying, letter))
            )

        lost = F.when(is_full, gain(F.left(held, F.lit(1)))).otherwise(0.0)
        lowest = F.when(is_full, F.least(state["lowest"], state["total"]))
        total = state["total"] + gain(enters) - lost
        return F.struct(
            *alias_columns(held=F.concat(staying, enters), total=total, lowest=lowest)
        )

    empty = F.struct(
        *alias_columns(
            held=F.lit(""), total=F.lit(0.0), lowest=F.lit(None).cast("double")
        )
    )
    lowest = F.aggregate(
        F.split(run, ""), empty, slide, lambda end: F.least(end.lowest, end.total)
    )
    width = F.least(F.length(run), F.lit(window))
    return F.log2(width) - F.try_divide(lowest, width)


def _find_rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    def long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], rule.pattern, rule.group))
            >= rule.least
        )

    matches = _find_matches(text, rule.pattern)
    counted = F.filter(matches, long_enough) if rule.least else matches
    return F.transform(
        counted, lambda match: _build_span(match, rank, rule.kind, F.lit(None))
    )


def _find_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    first_rank: int,
) -> Column:
    """Candidates are runs of all alphabets together; each class then measures its own runs."""

    def shortest(chars: CharacterClass) -> int:
        return min(chars.least, chars.window)

    def in_class(candidate: Column, chars: CharacterClass, rank: int) -> Column:
        def measured(run: Column) -> Column:
            entropy = peak_entropy(run["value"], chars.window)
            return _build_span(run, rank, chars.kind, F.round(entropy, 6))

        def is_random(span: Column) -> Column:
            scale = F.log2(span["end"] - span["start"]) / F.log2(F.lit(chars.window))
            return span["entropy"] >= chars.bits * F.least(scale, F.lit(1.0))

        pattern = _build_run_pattern(chars.alphabet, shortest(chars))
        spans = F.transform(
            _find_matches(candidate["value"], pattern, candidate["start"]), measured
        )
        return F.filter(spans, is_random)

    def random_runs(candidate: Column) -> Column:
        ranked = enumerate(classes, first_rank)
        return F.concat(*(in_class(candidate, chars, rank) for rank, chars in ranked))

    least = min(map(shortest, classes))
    run = _build_run_pattern("".join(chars.alphabet for chars in classes), least)
    candidates = _find_matches(text, run)
    if allow_list:
        allowed = "|".join(f"(?:{pattern})" for pattern in allow_list)

        def remainders(candidate: Column) -> Column:
            value = candidate["value"]
            pieces = F.zip_with(
                F.split(value, allowed),
                F.regexp_extract_all(value, F.lit(allowed), 0),
                lambda kept, spared: F.concat_ws(
                    "", kept, F.repeat(F.lit(" "), F.length(spared))
                ),
            )
            return _find_matches(F.array_join(pieces, ""), run, candidate["start"])

        def leaves_enough(candidate: Column) -> Column:
            return F.length(F.regexp_replace(candidate["value"], allowed, "")) >= least

        candidates = F.flatten(
            F.transform(F.filter(candidates, leaves_enough), remainders)
        )
        candidates = F.filter(candidates, leaves_enough)
    return F.flatten(F.transform(candidates, random_runs))


def _build_run_pattern(alphabet: str, least: int) -> str:
    letters = "".join(
        char if char.isalnum() else f"\\{char}" for char in sorted(set(alphabet))
    )
    return f"(?<![{letters}])[{letters}]{{{least},}}"


def _build_span(match: Column, rank: int, kind: str, entropy: Column) -> Column:
    place = alias_columns(start=match["start"], rank=F.lit(rank), end=match["end"])
    return F.struct(
        *place, *alias_columns(kind=F.lit(kind), entropy=entropy.cast("double"))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _find_matches(text: Column, pattern: str, origin: Column | None = None) -> Column:
    """The leftmost matches that do not overlap, each with ``value``, ``start`` and ``end``.

    The positions are running sums of the lengths of the matches and of the gaps between them.
    """

    def match(value: Column, end: Column) -> Column:
        return F.struct(
            *alias_columns(value=value, start=end - F.length(value), end=end)
        )

    def locate(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = _cumulative_sums(strides, F.lit(0) if origin is None else origin)
        return F.zip_with(
            values, F.when(F.size(values) > 0, ends).otherwise(F.array()), match
        )

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def _cumulative_sums(numbers: Column, origin: Column) -> Column:
    return _prefix_scan(numbers, origin, lambda total, number: total + number)


def _prefix_scan(
    numbers: Column, origin: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Every intermediate result of a fold. Appending copies an array, so it goes by blocks."""

    def append(results: Column, number: Column) -> Column:
        return F.array_append(results, step(F.element_at(results, -1), number))

    def fold(values: Column) -> Column:
        def add_block(results: Column, first: Column) -> Column:
            so_far = F.array(F.element_at(results, -1))
            block = F.aggregate(
                F.slice(values, first + 1, _SCAN_BLOCK_SIZE), so_far, append
            )
            return F.concat(results, F.slice(block, 2, _SCAN_BLOCK_SIZE))

        blocks = F.sequence(F.lit(0), F.size(values), F.lit(_SCAN_BLOCK_SIZE))
        return F.slice(
            F.aggregate(blocks, F.array(origin), add_block), 2, F.size(values)
        )

    return _let(numbers, fold)


def _mask_spans(text: Column, spans: Column) -> Column:
    """The text with an asterisk in place of every character that a span covers."""

    def rebuild(chars: Column) -> Column:
        def piece(done: Column, span: Column) -> Column:
            clear = F.greatest(
                F.coalesce(span["start"], F.size(chars)) - done, F.lit(0)
            )
            hidden = F.coalesce(span["end"] - done - clear, F.lit(0))
            shown = F.array_join(F.slice(chars, done + 1, clear), "")
            return F.concat(shown, F.repeat(F.lit("*"), hidden))

        reached = F.array_prepend(_prefix_scan(spans["end"], F.lit(0), F.greatest), 0)
        return F.array_join(F.zip_with(reached, spans, piece), "")

    return F.when(F.size(spans) == 0, text).otherwise(_let(F.split(text, ""), rebuild))
