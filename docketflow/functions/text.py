"""Text helpers: whitespace, blanks and the visible text of an HTML fragment.

Whitespace follows Python's ``str.isspace`` set: Unicode white space plus the
information separators U+001C to U+001F.  Java's plain ``\\s`` misses the
no-break space and plain ``trim`` strips only spaces, so both are avoided.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One whitespace character, Python's definition, as a Java regex fragment.
WS_CLASS = r"[\s\x1c-\x1f]"
# A value that is empty or made only of whitespace.
BLANK = r"(?U)^[\s\x1c-\x1f]*$"
_STRIP = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Named character references decoded by visible_text; "&amp;" is decoded last
# so that "&amp;lt;" yields the text "&lt;".
NAMED_ENTITIES = [
    ("&nbsp;", " "),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&apos;", "'"),
]

# Elements whose start or end tag breaks a line of visible text.
BLOCK_TAGS = (
    "address|article|aside|blockquote|caption|center|dd|div|dl|dt|fieldset|figcaption|figure|"
    "footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|tbody|tfoot|thead|tr|ul"
)


def strip_text(c: Column) -> Column:
    """Remove leading and trailing whitespace (Unicode, no-break space included)."""
    return F.regexp_replace(c, _STRIP, "")


def is_blank(c: Column) -> Column:
    """True when the value is empty or whitespace only; null stays null."""
    return c.rlike(BLANK)


def blank_to_null(c: Column) -> Column:
    """Null an empty or whitespace-only value; keep every other value exactly."""
    return F.when(~is_blank(c), c)


# Markup characters whose numeric references the fallback decoder also knows.
_MARKUP_REFS = [
    (r"&#0*60;|&#[xX]0*3[cC];", "<"),
    (r"&#0*62;|&#[xX]0*3[eE];", ">"),
    (r"&#0*38;|&#[xX]0*26;", "&amp;"),
]

# HTML 4 unescaping (every named and numeric reference) from Apache Commons
# Text, a library Spark itself ships; called through ``try_reflect``.
_UNESCAPE = ("org.apache.commons.text.StringEscapeUtils", "unescapeHtml4")


def decode_named(t: Column) -> Column:
    """Decode the common named references and references to markup characters, ``&amp;`` last."""
    for ref, char in NAMED_ENTITIES:
        t = F.replace(t, F.lit(ref), F.lit(char))
    for pattern, char in _MARKUP_REFS:
        t = F.regexp_replace(t, pattern, char)
    return F.replace(t, F.lit("&amp;"), F.lit("&"))


def decode_entities(t: Column) -> Column:
    """Decode every character reference of text that holds no markup.

    Uses the HTML 4 unescaper of Commons Text; a text it rejects (such as a
    reference to an impossible code point) falls back to ``decode_named``.
    """
    full = F.try_reflect(F.lit(_UNESCAPE[0]), F.lit(_UNESCAPE[1]), t)
    return F.when(t.contains("&"), F.coalesce(full, decode_named(t))).otherwise(t)


def clean_markup(html: Column) -> Column:
    """Drop comments, scripts and styles and collapse source whitespace.

    Apply once to a page section before cutting it into rows and cells; the
    per-cell step (``fragment_text``) then only has tags and references left.
    """
    t = F.regexp_replace(html, r"(?s)<!--.*?-->", "")
    t = F.regexp_replace(t, r"(?is)<(script|style)\b.*?</\1\s*>", "")
    t = F.when(html.rlike(r"(?i)<(?:!--|script|style)"), t).otherwise(html)
    return F.regexp_replace(t, r"[ \t\n\r\f]+", " ")


# Whitespace other than the line feed, for stripping around line breaks.
_LINE_WS = r"[[\s\x1c-\x1f]&&[^\n]]"


def fragment_text(fragment: Column, line_sep: str = "\n") -> Column:
    """Visible text of an already cleaned fragment (see ``clean_markup``).

    ``<br>`` and block boundaries become line breaks, cell ends a space, other
    tags vanish, entities are decoded, every line is stripped and the lines are
    joined with ``line_sep`` (``""`` deletes the breaks).  The whole text is
    stripped at the end.  A fragment with no markup and no entity (the common
    case) only needs the final strip, so it skips the other steps.

    Every step is a flat string expression (no nested lambda), because this
    runs inside ``transform`` over the cells of a row.
    """
    t = F.regexp_replace(fragment, r"(?i)<br\b[^>]*>", "\n")
    t = F.regexp_replace(t, rf"(?i)</?(?:{BLOCK_TAGS})\b[^>]*>", "\n")
    t = F.regexp_replace(t, r"(?i)</t[dh]\s*>", " ")
    t = F.regexp_replace(t, r"<[^>]*>", "")
    t = decode_entities(t)
    t = F.regexp_replace(t, rf"(?U){_LINE_WS}*\n{_LINE_WS}*", "\n")
    t = strip_text(t)
    if line_sep != "\n":
        t = F.replace(t, F.lit("\n"), F.lit(line_sep))
    marked = (F.instr(fragment, "<") > 0) | (F.instr(fragment, "&") > 0)
    return F.when(marked, t).otherwise(strip_text(fragment))


def visible_text(html: Column, line_sep: str = "\n") -> Column:
    """Visible text of a raw HTML fragment: ``fragment_text(clean_markup(html))``."""
    return fragment_text(clean_markup(html), line_sep)
