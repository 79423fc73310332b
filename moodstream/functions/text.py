"""Text functions: decoding, sentence splitting, tokenising and UTF-16 length.

All functions map Columns to Columns and stay inside one row, so they need no
shuffle and work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters counted as white space around sentences: space, tab, CR, LF.
# A no-break space is deliberately not white space.
WS = " \t\r\n"


# One sentence: starts at a non-white-space character and runs to the first
# end mark (. ! ?) with its directly following closing characters (" ' ) ])
# that is followed by white space, or else to the end of the text.
SENTENCE = (
    r"(?s)(?=[^ \t\r\n])"
    r"(?:.*?[.!?][\"')\]]*(?=[ \t\r\n])|.+)"
)

# One token of lower-cased text: a link, or a word with an optional # or @
# prefix and optional apostrophe suffixes ("don't", "l'eau").
TOKEN = r"https?://[^ \t\r\n]+|[#@]?[\p{L}\p{N}_]+(?:'\p{L}++)*+"

# A bare word, used to compare tracked terms with status fields.
WORD = r"[\p{L}\p{N}_]+"


def decode_utf8(binary: Column) -> Column:
    """Bytes to text; each ill-formed UTF-8 subpart becomes one U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def is_valid_utf8(binary: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (null stays null)."""
    return F.is_valid_utf8(binary.cast("string"))


def sentences(text: Column) -> Column:
    """ARRAY<STRING> of the text's sentences, in order, punctuation kept.

    Leading and trailing runs of space, tab, CR and LF are ignored; the white
    space run after a sentence end is dropped.  Null text gives null, blank
    text an empty array.
    """
    trimmed = F.rtrim(text, F.lit(" \t\r\n"))
    return F.regexp_extract_all(trimmed, F.lit(SENTENCE), 0)


def lower(text: Column) -> Column:
    """Lower case, character by character: a capital sigma never becomes a final one."""
    return F.lower(F.translate(text, "\u03a3", "\u03c3"))


def tokens(text: Column) -> Column:
    """ARRAY<STRING> of the lower-cased tokens of the text, in order."""
    return F.regexp_extract_all(lower(text), F.lit(TOKEN), 0)


def words(text: Column) -> Column:
    """ARRAY<STRING> of the lower-cased bare words of the text."""
    return F.regexp_extract_all(lower(text), F.lit(WORD), 0)


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a supplementary character counts 2."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def longest(sents: Column) -> Column:
    """STRUCT<len, neg, pos, sentence> of the longest sentence of an array.

    Longest by UTF-16 length; on a tie the lowest position wins.  Null when
    the array is null or empty.
    """
    ranked = F.transform(
        sents,
        lambda s, i: F.struct(
            utf16_length(s).alias("len"),
            (-i).alias("neg"),
            i.alias("pos"),
            s.alias("sentence"),
        ),
    )
    return F.array_max(ranked)


def blank(text: Column) -> Column:
    """True when text is empty or only space, tab, CR and LF."""
    return F.regexp_like(text, F.lit(r"^[ \t\r\n]*$"))
