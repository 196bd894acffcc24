"""Column functions that cut post text into tokens and hashtags.

A token is a maximal run of characters other than the five separators space,
tab, LF, CR and form feed. Other white space (no-break space, ideographic
space, vertical tab, line separator) stays inside a token. A hashtag token is
a token whose first character is '#'.

Two hashtag forms are used:

* raw: the token without its first '#', nothing else removed;
* cleaned: the raw form with trailing punctuation stripped, empty results
  dropped. Stripped characters are the 31 printable ASCII characters that are
  neither letters, digits, space nor '_', and Unicode punctuation (category P)
  below U+10000. '_', emoji, letters, digits and currency signs other than
  '$' are kept.

A mention is an '@' at the start of a token followed by one or more ASCII
letters, digits or '_' (the characters of an account name); the name ends at
the first other character and is compared in lower case, as account names
are case-insensitive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that separate tokens.
SEPARATOR_CHARS = " \t\n\r\f"
SEPARATORS = "[ \t\n\r\f]+"

# Raw hashtags straight from the text: a '#' at the start of the text or right
# after a separator, followed by the rest of its token. The pattern starts
# with the literal '#' (so the matcher skips other characters cheaply) and
# then looks back: the '#' must not follow a character other than a separator.
RAW_HASHTAG_PATTERN = "#(?<![^ \t\n\r\f]#)([^ \t\n\r\f]*)"

# Mentioned account names: an '@' at the start of the text or right after a
# separator, then the run of name characters that follows it.
MENTION_PATTERN = "@(?<![^ \t\n\r\f]@)([A-Za-z0-9_]+)"

# Trailing punctuation removed from cleaned hashtags (Java regular expression):
# POSIX punctuation or Unicode category P, except '_' and except characters
# above U+FFFF. \z anchors at the very end, unlike $, which would also match
# before a final line separator.
TRAILING_PUNCTUATION = r"[[\p{Punct}\p{IsPunctuation}]&&[^_]&&[\x00-\x{FFFF}]]+\z"


def _text(text) -> Column:
    return F.coalesce(_col(text), F.lit(""))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """All tokens of the text, in order, without empty tokens; null text gives []."""
    return F.array_remove(F.split(_text(text), SEPARATORS), "")


def hashtag_tokens(text) -> Column:
    """Tokens whose first character is '#', unchanged, in order."""
    return F.filter(tokens(text), lambda t: t.startswith("#"))


def raw_hashtags(text) -> Column:
    """Hashtag tokens without their first '#'; a bare '#' gives ''."""
    return F.regexp_extract_all(_text(text), F.lit(RAW_HASHTAG_PATTERN), 1)


def strip_trailing_punctuation(tag) -> Column:
    """Removes the trailing run of punctuation from one raw tag."""
    return F.regexp_replace(_col(tag), TRAILING_PUNCTUATION, "")


def clean_tag(raw_tag) -> Column:
    """Cleaned form of one raw tag, or null when nothing is left."""
    cleaned = strip_trailing_punctuation(raw_tag)
    return F.when(cleaned != "", cleaned)


def clean_hashtags(text) -> Column:
    """Cleaned hashtags of the text, in order, repeats kept, empties dropped."""
    return F.filter(
        F.transform(raw_hashtags(text), lambda t: F.regexp_replace(t, TRAILING_PUNCTUATION, "")),
        lambda t: t != "",
    )


def mentions(text) -> Column:
    """Lower-cased account names mentioned in the text, in order, repeats kept."""
    return F.transform(F.regexp_extract_all(_text(text), F.lit(MENTION_PATTERN), 1), lambda m: F.lower(m))


def related_tags_text(related) -> Column:
    """Joins a tag list with single spaces in code-point order."""
    return F.array_join(F.sort_array(_col(related)), " ")


def split_related_text(related_text) -> Column:
    """Inverse of related_tags_text; an empty or null string gives []."""
    c = _col(related_text)
    return F.when((c.isNull()) | (c == ""), F.array().cast("array<string>")).otherwise(F.split(c, " "))
