"""Translate regular expressions for the JVM and RE2, preserving semantics and avoiding catastrophic backtracking.

The reference semantics are those of the ``regex`` package in case-insensitive mode. To avoid relying on another engine's
case folding or character classes, every character in a pattern is expanded to the code points it matches in ``regex``.

In that package only ``I`` matches the dotless ``ı``, and only ``i`` matches the dotted ``İ``. To keep matching
fully case-insensitive, all four are treated as the same letter here.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

Ranges = Sequence[tuple[int, int]]

_TOKEN_PATTERN = regex.compile(
    r"""
    (?<mark> [\^$|] | \\[bBA] | \(\?[:=!] | \((?![?*]) )
  | (?: (?<mark> \) )
      | (?<character> [^\\\[\](){}*+?^$|]
          | \\(?: [^0-9A-Za-z] | [dDsSwWtnrf] | [pP]\{[^}]*\} | x[0-9A-Fa-f]{2} | u[0-9A-Fa-f]{4} )
          | \[\^?+\]?+ (?: \[:\^?[a-z]+:\] | \\. | [^\\\[\]] )*+ \]
        )
    )
    (?<repeat> (?: (?<sign> [*+?] ) | \{ (?<least> [0-9]{1,2} ) (?: ,(?<most> [0-9]{0,2} ) )? \} ) (?<mode> [?+]? ) )?
    """,
    regex.VERBOSE,
)
_I_VARIANTS_OUTSIDE_RANGES = regex.compile(
    r"(?:.-[ıİ]|[ıİ]-[^\]])(?<=\[[^\]]*)(*SKIP)(*FAIL)|[ıİ]"
)
# The JVM recurses once per token, and may backtrack through every combination of branches at each input position.
_MOST_JVM_PARTS, _MOST_JVM_CHOICES = 300, 256


class _Token(NamedTuple):
    """A character matcher or structural metacharacter, with its quantifier and the number of repeat counts it allows."""

    character: str | None
    mark: str | None
    repeat: str
    choices: float
    is_possessive: bool


def normalize_pattern(pattern: str) -> str:
    """Normalize a pattern for this module's translators, or for matching :func:`normalize_text` output with ``regex``."""
    return _I_VARIANTS_OUTSIDE_RANGES.sub("i", pattern)


def normalize_text(text: str) -> str:
    """Replace the dotless i and the dotted capital I with an ASCII i."""
    return text.replace("ı", "i").replace("İ", "i")


def to_jvm_pattern(pattern: str) -> str | None:
    """Translate a pattern for ``rlike``, or return None unless the JVM can match it in linear time with a shallow stack.

    This allows limited branching, no repeated groups, and at most one unbounded quantifier, only after a leading ``^``.
    """
    tokens = _tokenize(pattern)
    if (
        tokens is None
        or len(tokens) > _MOST_JVM_PARTS
        or any(t.mark and t.repeat not in ("", "?") for t in tokens)
    ):
        return None
    alternation_depths = [
        depth
        for token, depth in zip(tokens, _nesting_depths(tokens), strict=True)
        if token.mark == "|"
    ]
    is_anchored = pattern.startswith(("^", r"\A")) and 0 not in alternation_depths
    bounded_choices = [token.choices for token in tokens if token.choices < math.inf]
    if (
        len(tokens) - len(bounded_choices) > is_anchored
        or math.prod(bounded_choices) << len(alternation_depths) > _MOST_JVM_CHOICES
    ):
        return None
    replacements = {"^": r"\A", "$": r"(?=\n?\z)"}
    if any(token.mark in (r"\b", r"\B") for token in tokens):
        word = _jvm_char_class(_code_points(r"\w"))
        boundary = f"(?<={word})(?!{word})|(?<!{word})(?={word})"
        replacements |= {r"\b": f"(?:{boundary})", r"\B": f"(?!{boundary})"}
    return _render_tokens(tokens, _jvm_char_class, replacements)


def to_re2_pattern(pattern: str) -> str | None:
    """Translate a pattern for Arrow's RE2, which never backtracks.

    Return None if the pattern is too large or uses unsupported syntax, such as lookarounds or backreferences.
    """
    tokens = _tokenize(pattern)
    if tokens is None or any(
        token.is_possessive or token.mark in (r"\b", r"\B", "(?=", "(?!")
        for token in tokens
    ):
        return None
    # In RE2 the translated end anchor has to consume a trailing newline, so nothing may follow it.
    next_marks = [*(token.mark for token in tokens), "|"][1:]
    for token, depth, next_mark in zip(
        tokens, _nesting_depths(tokens), next_marks, strict=True
    ):
        if token.mark == "$" and (depth or next_mark != "|"):
            return None
    translated = _render_tokens(tokens, _flat_char_class, {"^": r"\A", "$": r"\n?\z"})
    try:
        pc.match_substring_regex(pa.array([""]), translated)
    except pa.ArrowInvalid:
        return None
    return translated


def _tokenize(pattern: str) -> list[_Token] | None:
    """Tokenize a well-formed pattern, or return None for unsupported syntax such as inline flags or backreferences."""
    matches = list(_TOKEN_PATTERN.finditer(pattern))
    if sum(len(match[0]) for match in matches) < len(pattern):
        return None

    def count_choices(match: regex.Match) -> float:
        if match["sign"] in ("*", "+") or match["most"] == "":
            return math.inf
        return (
            2
            if match["sign"]
            else 1 + int(match["most"]) - int(match["least"]) if match["most"] else 1
        )

    return [
        _Token(
            m["character"],
            m["mark"],
            m["repeat"] or "",
            count_choices(m),
            m["mode"] == "+",
        )
        for m in matches
    ]


def _nesting_depths(tokens: Sequence[_Token]) -> list[int]:
    return list(
        accumulate(
            (token.mark or "").count("(") - (token.mark == ")") for token in tokens
        )
    )


def _render_tokens(
    tokens: Sequence[_Token],
    render_class: Callable[[Ranges], str],
    replacements: Mapping[str, str],
) -> str:
    def render_token(token: _Token) -> str:
        return replacements.get(token.mark, token.mark) or render_class(
            _code_points(token.character)
        )

    return "".join(render_token(token) + token.repeat for token in tokens)


@cache
def _unicode_characters() -> list[str]:
    """Return all Unicode characters in order, as two strings: below and above the surrogate range."""
    return [
        np.arange(*span, dtype="<u4").tobytes().decode("utf-32-le")
        for span in ((0xD800,), (0xE000, 0x110000))
    ]


@cache
def _cased_letters() -> str:
    """Return all cased letters. Only the first two Unicode planes contain cased scripts."""
    below_surrogates, above_surrogates = _unicode_characters()
    return "".join(
        regex.findall(
            r"\p{Changes_When_Casemapped}+",
            below_surrogates + above_surrogates[: above_surrogates.index("\U00020000")],
        )
    )


@cache
def _code_points(character: str) -> Ranges:
    """Return the code point ranges a character token matches. A literal can only match itself or a cased letter."""
    if character != "." and len(character) == 1:
        letters = _cased_letters()
        case_variants = (
            letters[match.start()]
            for match in regex.finditer(
                character, normalize_text(letters), regex.IGNORECASE
            )
        )
        return [
            (code_point, code_point)
            for code_point in sorted(map(ord, {character, *case_variants}))
        ]
    return [
        (ord(alphabet[match.start()]), ord(alphabet[match.end() - 1]))
        for alphabet in _unicode_characters()
        for match in regex.finditer(
            f"{character}+", normalize_text(alphabet), regex.IGNORECASE
        )
    ]


def _flat_char_class(ranges: Ranges) -> str:
    """Render ranges as a flat character class.

    Supplementary characters are left unescaped, which stops the JVM from matching inside a surrogate pair.
    """

    def escape(code_point: int) -> str:
        return chr(code_point) if code_point > 0xFFFF else rf"\x{{{code_point:x}}}"

    members = "".join(
        escape(low) + (f"-{escape(high)}" if high > low else "") for low, high in ranges
    )
    return f"[{members}]" if ranges else r"[^\s\S]"


def _jvm_char_class(ranges: Ranges) -> str:
    """Render a character class for the JVM, which scans ranges linearly, nesting long lists into a binary search tree."""
    if len(ranges) <= 8:
        return _flat_char_class(ranges)
    halves = ranges[: len(ranges) // 2], ranges[len(ranges) // 2 :]
    return (
        "["
        + "".join(
            f"[{_flat_char_class([(half[0][0], half[-1][1])])}&&{_jvm_char_class(half)}]"
            for half in halves
        )
        + "]"
    )
