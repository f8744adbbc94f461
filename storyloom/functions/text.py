"""Column expressions for cleaning article bodies and splitting nouns.

All of these are built-in Spark SQL expressions (regular expressions, string
and higher-order functions), so they run inside whole-stage code generation
on the executors and need no Python worker.
"""

from __future__ import annotations

from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker that a crawled body is plain text rather than HTML.
TEXT_PREFIX = "text://"

# Opening and closing comments that delimit a related-articles block.
RELATED_OPEN = "<!-- r_start"
RELATED_CLOSE = "r_end //-->"

# A cleaned body that starts with this phrase ("there is no content") is
# replaced by the headline.
NO_CONTENT = "내용이 없습니다"

# Characters kept by keep_letters: Hangul syllables, Hangul compatibility
# consonants and vowels, and ASCII letters.  Everything else becomes a space,
# which spaces already are.
NON_LETTERS = "[^가-힣ㄱ-ㅎㅏ-ㅣa-zA-Z ]"

# One pass removing markup: comments, script and style elements with their
# content, link elements with their text, and any other start or end tag,
# declaration or processing instruction.
# Attributes may hold '>' inside quotes; a tag with an odd quote ends at its
# first '>'.
_REST = r"""(?:(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>)"""
_HIDDEN = (
    r"<!--.*?-->"
    rf"|<script\b{_REST}.*?</script\s*>"
    rf"|<style\b{_REST}.*?</style\s*>"
)
_LINK = rf"<a(?:>|[\s/]{_REST}).*?</a\s*>"
_MARKUP = rf"(?is){_HIDDEN}|{_LINK}|<[a-z/!?]{_REST}"

# Named character references that came with HTML 5, each followed by its text.
# An ampersand stays escaped, since the older names are decoded afterwards.
_HTML5_NAMES = "\x01".join(
    f"{name[:-1]}\x02{text.replace('&', '&amp;')}"
    for name, text in html5.items()
    if name.endswith(";") and name[:-1] not in name2codepoint
)
_HTML5_NAMED = f"&(?!(?:{'|'.join(name2codepoint)});)([a-zA-Z][a-zA-Z0-9]*);"

# Numeric character references beyond the last code point.
_NO_CHARACTER = (
    r"&#[xX]0*+(?:[0-9a-fA-F]{7,}|[2-9a-fA-F][0-9a-fA-F]{5}|1[1-9a-fA-F][0-9a-fA-F]{4})"
    r"(?![0-9a-fA-F]);?"
    r"|&#0*+(?:[0-9]{8,}|[2-9][0-9]{6}|1[2-9][0-9]{5}|11[2-9][0-9]{4}|111[5-9][0-9]{3}"
    r"|1114[2-9][0-9]{2}|11141[2-9][0-9]|111411[2-9])(?![0-9]);?"
)

# Tokens: runs of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Unicode-aware white space, used to split noun strings into words.
WHITESPACE = r"(?U)[\s\x{1c}-\x{1f}]+"

# Particles that follow a Korean noun.  One of CASES may be followed by one of TOPICS.
PARTICLES = ["이", "가", "을", "를"]
CASES = ["에", "에서", "에게", "와", "과", "로", "으로", "까지", "부터"]
TOPICS = ["은", "는", "의", "도", "만"]

# Hangul syllables; a word containing one is reduced to its lexicon prefix.
HANGUL_SYLLABLE = "[가-힣]"


def _java_quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def null_as_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def strip_text_prefix(c: Column) -> Column:
    """Remove the plain-text marker when the body starts with it."""
    return F.regexp_replace(null_as_empty(c), "^" + _java_quote(TEXT_PREFIX), "")


def strip_text_prefix_legacy(c: Column) -> Column:
    """Cut the first seven characters whenever the marker occurs anywhere.

    Legacy mode: the marker is looked for anywhere in the body, but the
    first seven characters are what is removed.
    """
    body = null_as_empty(c)
    return F.when(body.contains(TEXT_PREFIX), F.substring(body, 8, 2147483647)).otherwise(body)


def _bind(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def strip_related_blocks(c: Column) -> Column:
    """Delete the first related-articles block, and search the result again, until none is left.

    Blocks cross lines and do not nest; an opener without a closer after it
    stays, with all that follows.  One pass deletes all blocks of a text.  Only
    where a deletion has joined the ends of a new block is the text searched
    again, at most once for each closer that is left.
    """
    opener, closer = _java_quote(RELATED_OPEN), _java_quote(RELATED_CLOSE)
    block = f"(?s){opener}.*?{closer}|({opener}.*)"

    def again(text: Column) -> Column:
        rest = F.when(text.contains(RELATED_OPEN), F.substring(text, F.instr(text, RELATED_OPEN), F.length(text)))
        closers = (F.length(rest) - F.length(F.replace(rest, F.lit(RELATED_CLOSE), F.lit("")))) / len(RELATED_CLOSE)
        searches = F.array_repeat(F.lit(0), F.coalesce(closers, F.lit(0)).cast("int"))
        return F.aggregate(searches, text, lambda t, _: F.regexp_replace(t, block, "$1"))

    return F.when(c.contains(RELATED_OPEN), _bind(F.regexp_replace(c, block, "$1"), again)).otherwise(c)


def drop_link_elements(c: Column) -> Column:
    """Remove ``<a>`` elements with the text inside them, but none in comments, scripts or styles."""
    return F.regexp_replace(c, rf"(?is)({_HIDDEN})|{_LINK}", "$1")


def _decode_html5_names(c: Column) -> Column:
    """Decode the named references that only HTML 5 knows, such as ``&check;``."""
    names = F.str_to_map(F.lit(_HTML5_NAMES), F.lit("\x01"), F.lit("\x02"))

    def decode(text: Column, name: Column) -> Column:
        return F.replace(text, F.concat(F.lit("&"), name, F.lit(";")), names[name])

    def decoded(text: Column) -> Column:
        every = F.array_distinct(F.regexp_extract_all(text, F.lit(_HTML5_NAMED), 1))
        found = F.filter(every, lambda n: names[n].isNotNull())
        return F.when(text.rlike(_HTML5_NAMED), F.aggregate(found, text, decode)).otherwise(text)

    return _bind(c, decoded)


def decode_entities(c: Column) -> Column:
    """Decode numeric and named HTML character references.

    ``&amp`` without its semicolon is completed first, as browsers do.  A
    number that names no character becomes U+FFFD.
    """
    known = F.regexp_replace(_decode_html5_names(c), _NO_CHARACTER, "\ufffd")
    fixed = F.regexp_replace(known, "&amp(?!;)", "&amp;")
    return F.call_function(
        "reflect",
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        fixed,
    )


def extract_html_text(c: Column) -> Column:
    """Visible text of an HTML fragment with no separator between elements."""
    return decode_entities(F.regexp_replace(c, _MARKUP, ""))


def strip_bylines(c: Column) -> Column:
    """Delete each ``[...]`` span: from a '[' to the first ']' after it."""
    return F.regexp_replace(c, r"\[[^\]]*\]", "")


def keep_letters(c: Column) -> Column:
    """Turn every non-letter into one space, then trim the ends."""
    return F.trim(F.regexp_replace(c, NON_LETTERS, " "))


def fallback_to_title(content: Column, title: Column) -> Column:
    """Use the headline (brackets removed) when the body says nothing."""
    return F.when(
        (content == "") | content.startswith(NO_CONTENT),
        strip_bylines(null_as_empty(title)),
    ).otherwise(content)


def clean_body(data: Column, legacy: bool = False) -> Column:
    """The cleaning chain of a raw body, before the headline fallback."""
    body = strip_text_prefix_legacy(data) if legacy else strip_text_prefix(data)
    body = strip_related_blocks(body)
    body = extract_html_text(body)
    body = strip_bylines(body)
    return keep_letters(body)


def split_words(c: Column) -> Column:
    """Split on runs of white space, dropping empty pieces."""
    return F.filter(F.split(c, WHITESPACE), lambda w: w != "")


def strip_particle(word: Column) -> Column:
    """A word without the longest particle that ends it and leaves two or more characters."""
    alone, case, topic = ("|".join(particles) for particles in (PARTICLES, CASES, TOPICS))
    return F.regexp_replace(word, f"(?s)^(.{{2,}}?)(?:{alone}|{topic}|(?:{case})(?:{topic})?)\\z", "$1")


def tokens(c: Column) -> Column:
    """Lowercased runs of two or more word characters, in order."""
    return F.regexp_extract_all(F.lower(null_as_empty(c)), F.lit(TOKEN_PATTERN), 0)
