"""Text cleansing expressions.

Every function takes and returns a ``Column`` built only from Spark SQL
built-ins, so the work stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A private-use character marks the word breaks we insert for ``initcap``; it
# does not occur in the operational data.
_BREAK_MARK = "\ue000"

# Word separators: white space and ASCII punctuation, except the apostrophe
# (so "O'neil" stays one word).
_SEPARATOR = r"([\p{Punct}\t\n\x0B\f\r&&[^']])"


def trimmed(c: Column) -> Column:
    """The value with surrounding white space removed."""
    return F.trim(c)


def upper_trim(c: Column, default: str | None = None) -> Column:
    """Trimmed and upper-cased; ``default`` replaces NULL only (not "")."""
    out = F.upper(F.trim(c))
    return out if default is None else F.coalesce(out, F.lit(default))


def title_case(c: Column, default: str | None = None) -> Column:
    """Capitalise every word; words break at white space and punctuation.

    ``initcap`` alone only breaks at spaces ("Ana-maría"), so each separator
    other than a space is first followed by a marked space, ``initcap`` runs,
    and the marks are removed again: "ana-maría c/mayor" -> "Ana-María C/Mayor".
    """
    marked = F.regexp_replace(c, _SEPARATOR, "$1" + _BREAK_MARK + " ")
    out = F.replace(F.initcap(marked), F.lit(_BREAK_MARK + " "), F.lit(""))
    return out if default is None else F.coalesce(out, F.lit(default))


def title_case_trimmed(c: Column, default: str | None = None) -> Column:
    """Title case of the trimmed text."""
    return title_case(F.trim(c), default)


def remove_chars(c: Column, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(c, chars, "")


def normalize_id(c: Column) -> Column:
    """Upper-case an id and remove every space: " an- 12" -> "AN-12"."""
    return F.upper(F.replace(c, F.lit(" "), F.lit("")))


# Accented Spanish letters and their plain forms, used to compare free text
# such as "adopción" and "adopcion".
ACCENTED = "áéíóúüàèìòùÁÉÍÓÚÜÀÈÌÒÙ"
UNACCENTED = "aeiouuaeiouAEIOUUAEIOU"


def strip_accents(c: Column) -> Column:
    """Replace accented vowels by their plain forms."""
    return F.translate(c, ACCENTED, UNACCENTED)


def clean_person_name(c: Column) -> Column:
    """Person name: placeholders become ``Anónimo``, digits are removed.

    NULL, blank, or text containing ``null`` or ``error`` in any case gives
    ``Anónimo``; otherwise digits are removed, the rest trimmed and title-cased.
    """
    low = F.lower(c)
    is_placeholder = (
        c.isNull()
        | (F.trim(c) == "")
        | low.contains("null")
        | low.contains("error")
    )
    cleaned = title_case(F.trim(F.regexp_replace(c, "[0-9]", "")))
    return F.when(is_placeholder, F.lit("Anónimo")).otherwise(cleaned)


def null_word_to_null(c: Column) -> Column:
    """Title case of the trimmed text, with the literal word ``null`` as NULL."""
    t = F.trim(c)
    return F.when(F.lower(t) == "null", F.lit(None).cast("string")).otherwise(title_case(t))


def default_when_null_word(c: Column, default: str) -> Column:
    """``default`` when NULL or containing ``null`` (any case); else title case."""
    t = F.trim(c)
    return F.when(c.isNull() | F.lower(t).contains("null"), F.lit(default)).otherwise(
        title_case(t)
    )


def clean_email(c: Column) -> Column:
    """Lower-cased trimmed e-mail when it looks like ``x@y.z``; else NULL."""
    t = F.trim(c)
    ok = (F.lower(t) != "null") & c.like("%@%.%")
    return F.when(ok, F.lower(t))


def digits_only(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def clean_phone(c: Column, prefix: str = "34", digits: int = 9) -> Column:
    """Digits of the phone with one leading country prefix removed.

    NULL unless exactly ``digits`` digits remain: "+34 600-000-001" ->
    "600000001"; "0034600000001" -> NULL.
    """
    local = F.regexp_replace(digits_only(F.trim(c)), "^" + prefix, "")
    return F.when(F.length(local) == digits, local)


def clean_postal_code(c: Column, digits: int = 5) -> Column:
    """Digits of the postal code when exactly ``digits`` of them; no padding."""
    d = digits_only(F.trim(c))
    return F.when(F.length(d) == digits, d)


def pad_left(c: Column, width: int, fill: str = "0") -> Column:
    """Left-pad to ``width``; longer values are kept whole (``lpad`` would cut)."""
    return F.when(F.length(c) < width, F.lpad(c, width, fill)).otherwise(c)


def map_synonyms(c: Column, groups: dict[str, list[str]], default: str) -> Column:
    """Map the trimmed upper-cased value through synonym groups.

    ``groups`` maps the canonical value to its spellings; values outside every
    group give ``default``.
    """
    u = F.upper(F.trim(c))
    out = None
    for canonical, spellings in groups.items():
        cond = u.isin(spellings)
        out = F.when(cond, F.lit(canonical)) if out is None else out.when(cond, F.lit(canonical))
    return out.otherwise(F.lit(default))
