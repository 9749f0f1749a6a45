"""SQL expressions for cleaning manually entered text."""

from slotsync.functions.sql import literal

# Matches Python's definition of whitespace, including line breaks and non-breaking spaces.
_SPACES = r"\p{IsWhite_Space}\x1c-\x1f"
PADDING = f"[{_SPACES}]*+"
UP_TO_PADDING = f"(?s:.*[^{_SPACES}])"

# The acute accent, which some keyboards produce instead of an apostrophe.
STRAY_ACCENT = "´"

_CASED = r"a-zA-Z\p{IsLowercase}\p{IsUppercase}\p{Lt}"


def blank_to_null(text: str) -> str:
    """Convert empty strings to null."""
    return f"nullif({text}, '')"


def remove_stray_accents(text: str) -> str:
    """Remove standalone acute accents, preserving accented letters."""
    return f"replace({text}, {literal(STRAY_ACCENT)}, '')"


def trimmed(text: str) -> str:
    """Strip all leading and trailing whitespace; Spark's ``trim`` removes only spaces."""
    return rf"regexp_extract({text}, r'\A{PADDING}({UP_TO_PADDING})', 1)"


def has_content(text: str) -> str:
    """Check whether the text contains a non-whitespace character. False for null."""
    return rf"coalesce(NOT {text} RLIKE r'\A{PADDING}\z', false)"


def normalize_for_matching(text: str) -> str:
    """Trim and lowercase the text for case-insensitive matching."""
    return f"lower({trimmed(text)})"


def title_case(text: str) -> str:
    """Apply title case with any uncased character as a delimiter: ``o'neil`` becomes ``O'Neil``.

    ``initcap`` only splits on spaces, so a sentinel (the noncharacter U+FFFF plus a space) is
    temporarily inserted at the remaining word boundaries. Any U+FFFF already in the input is
    also followed by a sentinel so that it is preserved.
    """
    with_sentinels = (
        rf"regexp_replace({text}, r'[^ {_CASED}](?=[{_CASED}])|\uFFFF', '$0\uFFFF ')"
    )
    return rf"replace(initcap({with_sentinels}), '\uFFFF ', '')"


def is_clean_text(text: str) -> str:
    """Build a cheap check for capitalized Latin words that no rule in this module would change."""
    word_pattern = "[A-Z][a-zß-öø-ÿ]*+"
    return rf"{text} RLIKE r'\A{word_pattern}(?:[.,]?+[ \x27-]{word_pattern})*+\z'"


def status_text(text: str) -> str:
    """Normalize a status, e.g. `` check - out`` becomes ``Check-Out``."""
    return title_case(f"regexp_replace({trimmed(text)}, r'{PADDING}-{PADDING}', '-')")
