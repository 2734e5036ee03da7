"""Name and postal address normalization for matching. Missing values become empty strings."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generational name suffixes.
GENERATION_SUFFIXES = ("jr", "sr", "ii", "iii", "iv")

# Street suffixes and their postal abbreviations.
STREET_SUFFIX_ABBREVIATIONS = {
    "avenue": "ave",
    "boulevard": "blvd",
    "circle": "cir",
    "court": "ct",
    "drive": "dr",
    "highway": "hwy",
    "lane": "ln",
    "parkway": "pkwy",
    "place": "pl",
    "road": "rd",
    "street": "st",
    "terrace": "ter",
}

# Placeholder local parts that people enter when they have no email address to give.
EMAIL_PLACEHOLDERS = """
    none no na n/a null nobody noemail no-email nomail noreply no-reply donotreply unknown declined
    refused test dummy x xxx
""".split()

_FUZZY_MATCH_LENGTH_RANGE = (5, 16)

_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)
_COMBINING_MARKS_PATTERN = r"\p{InCombiningDiacriticalMarks}"


def plain_words(text: Column) -> Column:
    """Normalize text to lowercase, single-spaced words without accents or punctuation."""
    lower = F.lower(text)
    unaccented = F.regexp_replace(
        F.translate(lower, _ACCENTED, _UNACCENTED), _COMBINING_MARKS_PATTERN, ""
    )
    normalized = F.when(F.octet_length(text) == F.length(text), lower).otherwise(
        unaccented
    )
    without_apostrophes = F.replace(F.replace(normalized, F.lit("'")), F.lit("’"))
    return F.coalesce(
        F.trim(F.regexp_replace(without_apostrophes, r"[^\p{L}\p{M}\p{N}]+", " ")),
        F.lit(""),
    )


def first_word(words: Column | str) -> Column:
    return F.substring_index(words, " ", 1)


def last_word(words: Column | str) -> Column:
    return F.substring_index(words, " ", -1)


def _before_last_word(words: Column) -> Column:
    return F.left(words, F.length(words) - F.length(last_word(words)))


def normalize_name_order(full_name: Column) -> Column:
    """Reorder a full name to put the given name first, and remove any quoted nickname."""
    without_nickname = F.regexp_replace(full_name, '"[^"]*"', " ")
    suffix = rf"[\s,]+(?:{'|'.join(GENERATION_SUFFIXES)})\W*"
    surname_first_pattern = (
        rf"(?is)^([^,]+?)({suffix})?(?!{suffix}\z),(.+?)({suffix})?\z"
    )
    reordered = F.regexp_replace(without_nickname, surname_first_pattern, "$3 $1$2$4")
    return F.when(
        full_name.contains(",") | full_name.contains('"'), reordered
    ).otherwise(full_name)


def extract_generation(name: Column) -> Column:
    """Return the 1-based position of the name's suffix in ``GENERATION_SUFFIXES``, or null."""
    position = F.find_in_set(last_word(name), F.lit(",".join(GENERATION_SUFFIXES)))
    return F.when(position > 0, position)


def strip_generation_suffix(name: Column) -> Column:
    has_suffix = last_word(name).isin(*GENERATION_SUFFIXES)
    return F.when(has_suffix, F.rtrim(_before_last_word(name))).otherwise(name)


def extract_street_line(address: Column) -> Column:
    """Extract the line that starts with a house number from a multiline address, if it has one."""
    numbered_line = F.regexp_replace(address, r"(?sm)\A.*?^ *(\d[^\r\n]*).*", "$1")
    return F.when(address.contains("\n"), numbered_line).otherwise(address)


def abbreviate_street_suffix(street: Column) -> Column:
    abbreviations = F.create_map(
        *[F.lit(word) for pair in STREET_SUFFIX_ABBREVIATIONS.items() for word in pair]
    )
    return F.coalesce(
        F.concat(_before_last_word(street), abbreviations[last_word(street)]), street
    )


def extract_house_number(street: Column) -> Column:
    return F.regexp_extract(street, r"^\d+", 0)


def street_phonetic_key(street: Column) -> Column:
    """Return the Soundex code of a street name, excluding the house number and street suffix."""
    suffixes = "|".join(STREET_SUFFIX_ABBREVIATIONS.values())
    return F.soundex(
        F.regexp_replace(street, rf"^\d+[a-z]? | (?:{suffixes})\b.*| ", "")
    )


def deletion_variants(name: Column) -> Column:
    """Return the name and each variant formed by deleting one interior letter.

    Two names share a variant if they differ by one interior typo. Short names, the first letter and
    the last two letters are excluded, since they distinguish Jon from Joan and Mario from Maria.
    """
    variants = F.transform(
        F.sequence(F.lit(2), F.length(name) - 2),
        lambda pos: F.overlay(name, F.lit(""), pos, 1),
    )
    is_fuzzy_eligible = F.length(name).between(*_FUZZY_MATCH_LENGTH_RANGE)
    return F.when(is_fuzzy_eligible, F.array_append(variants, name)).otherwise(
        F.array(name)
    )


def nullify_placeholder_email(email: Column) -> Column:
    """Replace a placeholder or null email address with an empty string."""
    return F.when(
        ~F.substring_index(email, "@", 1).isin("", *EMAIL_PLACEHOLDERS), email
    ).otherwise("")


def postal_code_or_null(code: Column, length: int) -> Column:
    """Extract a ``length``-digit postal code, or an empty string if it is invalid or all zeros."""
    digits = F.regexp_extract(code, rf"^ *(?!0{{{length}}})(\d{{{length}}})(?!\d)", 1)
    return F.coalesce(digits, F.lit(""))
