"""Text cleaning and tokenising expressions (all built-in, JVM-side)."""

from __future__ import annotations

from html.entities import name2codepoint

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as str.strip() sees it: Java's (?U)\s plus the ASCII
# information separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"


def strip_unicode(c: Column) -> Column:
    """Remove Unicode whitespace at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(c, r"(?U)^" + _WS + "+|" + _WS + "+$", "")


def clean_post(text: Column) -> Column:
    """The classifier's post cleaning, in order: links, @mentions, #tags, 'RT', lower, strip.

    Mentions and tags stop at the first non-ASCII-alphanumeric character, and 'RT'
    is removed inside words too, as the original cleaning does.
    """
    t = F.regexp_replace(text, r"(?U)http\S+", "")
    t = F.regexp_replace(t, r"@[A-Za-z0-9]+", "")
    t = F.regexp_replace(t, r"#[A-Za-z0-9]+", "")
    t = F.replace(t, F.lit("RT"), F.lit(""))
    return strip_unicode(F.lower(t))


# Characters the word index turns into spaces: ASCII punctuation except the
# apostrophe, plus tab and newline.
WORD_INDEX_FILTERS = string.punctuation.replace("'", "") + "\t\n"


def word_index_tokens(text: Column) -> Column:
    """Lower-case, punctuation/tab/newline to spaces, split on spaces, drop empty pieces."""
    spaced = F.translate(F.lower(text), WORD_INDEX_FILTERS, " " * len(WORD_INDEX_FILTERS))
    return F.filter(F.split(spaced, " "), lambda t: t != "")


def ascii_word_tokens(text: Column) -> Column:
    """Maximal runs of ASCII letters in the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit("([a-z]+)"), 1)


def code_points(text: Column) -> Column:
    """The text as an array of single code points (surrogate pairs kept together)."""
    return F.regexp_extract_all(text, F.lit("(?s)(.)"), 1)


# Named HTML entities and their characters; a non-breaking space counts as a space.
HTML_ENTITIES = {name: chr(code) for name, code in name2codepoint.items()} | {"nbsp": " ", "apos": "'"}


def decode_entities(text: Column) -> Column:
    """Named, decimal and hexadecimal HTML entities as characters; unknown ones stay as they are."""
    pattern = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"
    names = F.str_to_map(F.lit("\n".join(f"{name}={value}" for name, value in HTML_ENTITIES.items())), F.lit("\n"), F.lit("="))

    def character(entity: Column) -> Column:
        digits = F.regexp_extract(entity, r"^&#[xX]?([0-9a-fA-F]+);$", 1)
        code = F.when(entity.rlike("^&#[xX]"), F.conv(digits, 16, 10)).when(entity.startswith("&#"), digits).try_cast("int")
        valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        number = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
        return F.coalesce(number, F.try_element_at(names, F.regexp_extract(entity, "^&(.*);$", 1)), entity)

    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("entity"))
    decoded = F.array_join(F.transform(parts, lambda p: F.concat(
        p["before"], F.when(p["entity"].isNull(), "").otherwise(character(p["entity"])))), "")
    return F.when(text.contains("&"), decoded).otherwise(text)


def html_text(fragment: Column) -> Column:
    """Tags removed, entities decoded, Unicode whitespace stripped at both ends."""
    return strip_unicode(decode_entities(F.regexp_replace(fragment, r"<[^>]*>", "")))


def has_keyword_pair(tokens: Column, keywords) -> Column:
    """True when at least two distinct keywords occur among the tokens."""
    kw = F.array(*[F.lit(k) for k in dict.fromkeys(keywords)])
    return F.size(F.array_intersect(tokens, kw)) >= 2
