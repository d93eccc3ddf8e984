"""Text transforms: HTML entity decoding, slugs, white space handling.

Everything here is a Spark ``Column`` expression, so it runs inside the JVM's
generated code on every executor; no Python runs per row.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeshift.functions.unicode_tables import (DOUBLE, GLIDE, HANGUL_FINALS, HANGUL_INITIALS, HANGUL_VOWELS,
                                                 greek_and_kana, python_whitespace, regex_class, transliteration)

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _constant_map(entries: dict[str, str]) -> Column:
    """A map of constants. It is one literal in the plan, which Spark turns into a map before the job starts."""
    rows = "\u001e".join(f"{key}\u001f{value}" for key, value in entries.items())
    return F.str_to_map(F.lit(rows), F.lit("\u001e"), F.lit("\u001f"))


@lru_cache(maxsize=1)
def _entity_maps() -> tuple[Column, Column]:
    """Named character references by their full text: the usual ones of HTML 4 and ``&apos;``, and all others of HTML 5."""
    names = {f"&{name}": text for name, text in html5.items() if name.endswith(";")}
    usual = {name for name in names if name[1:-1] in name2codepoint or name == "&apos;"}
    return (_constant_map({name: names[name] for name in sorted(usual)}),
            _constant_map({name: names[name] for name in sorted(names.keys() - usual)}))


def _decode_entity_token(tok: Column) -> Column:
    # A map is searched from its start, so the long one is asked last.
    named = F.coalesce(*[F.try_element_at(entries, tok) for entries in _entity_maps()])
    dec = F.regexp_extract(tok, r"^&#0*([0-9]{1,8});$", 1)
    hexa = F.regexp_extract(tok, r"^&#[xX]0*([0-9a-fA-F]{1,7});$", 1)
    code = (F.when(dec != "", dec.cast("bigint"))
             .when(hexa != "", F.conv(hexa, 16, 10).cast("bigint")))
    valid = (code >= 1) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    numeric = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
    is_ref = tok.startswith("&") & tok.endswith(";")
    return F.when(is_ref, F.coalesce(named, numeric, tok)).otherwise(tok)


def decode_entities(c: ColumnOrName) -> Column:
    """Decode HTML character references in one left-to-right pass.

    Named references of HTML 5, some of which stand for two characters, and decimal or hexadecimal
    numeric references are decoded when they end in ``;``. Unknown names, references without
    ``;`` and invalid code points are kept as written. One pass means ``&amp;amp;``
    becomes ``&amp;``. Null stays null.
    """
    col = _col(c)
    tokens = F.split(col, r"(?=&)|(?<=;)")
    decoded = F.array_join(F.transform(tokens, _decode_entity_token), "")
    return F.when(col.contains("&"), decoded).otherwise(col)


def transliterate(c: ColumnOrName) -> Column:
    """Spell Latin (and Russian Cyrillic) letters in ASCII.

    Accents are dropped, ligatures and full-width letters are unfolded, and letters
    without a decomposition such as ``æ``, ``œ``, ``ß`` and ``ø`` get their usual
    spelling. Characters of other scripts are left alone.
    """
    src, dst, deleted, multi = transliteration()
    col = F.translate(_col(c), src + deleted, dst)
    expanded = reduce(lambda acc, kv: F.replace(acc, F.lit(kv[0]), F.lit(kv[1])), multi, col)
    # Few texts have a character left that one ASCII character doesn't spell.
    return F.when(F.octet_length(col) == F.length(col), col).otherwise(expanded)


def _romanised_letter(letter: Column) -> Column:
    code = F.ascii(letter)
    place = code - 0xAC00
    # A Korean syllable's code counts through its final, then its vowel, then its initial.
    parts = [(HANGUL_INITIALS, place / 588), (HANGUL_VOWELS, place % 588 / 28), (HANGUL_FINALS, place % 28)]
    syllable = F.when(code.between(0xAC00, 0xD7A3), F.concat(
        *[F.get(F.array(*map(F.lit, names)), at.cast("int")) for names, at in parts]))
    other = F.when((code > 127) & letter.rlike(r"\p{L}"), F.lower(F.hex(F.encode(letter, "UTF-8"))))
    return F.coalesce(F.try_element_at(_constant_map(greek_and_kana()), letter), syllable, other, letter)


def romanise(c: ColumnOrName) -> Column:
    """Spell lower-case texts that hold Greek, Japanese kana or Korean in Latin letters.

    In these texts, letters of further scripts, such as Chinese characters, become their UTF-8
    code in hexadecimal, so that names that differ in them only stay apart. Other texts are left alone.
    """
    def spelled(text: Column) -> Column:
        s = F.array_join(F.transform(F.split(text, ""), _romanised_letter), "")
        s = F.regexp_replace(s, f"(sh|ch|j)i{GLIDE}y", "$1")
        s = F.regexp_replace(s, f"i{GLIDE}y", "y")
        s = F.regexp_replace(s, f"{DOUBLE}([a-z])", "$1$1")
        return F.when(text.rlike(r"[\p{IsGreek}\p{IsHiragana}\p{IsKatakana}\x{AC00}-\x{D7A3}]"),
                      F.regexp_replace(s, f"[{GLIDE}{DOUBLE}]", "")).otherwise(text)

    # Inside the lambda, the text is a value that was computed once. Most texts are ASCII by now.
    return F.get(F.transform(F.array(_col(c)), lambda text: F.when(
        F.octet_length(text) == F.length(text), text).otherwise(spelled(text))), F.lit(0))


#: Digits of character code in a slug; a longer code is cut here and followed by a hash of all of it.
CODE_SLUG_CHARS = 60


def slugify(c: ColumnOrName) -> Column:
    """URL slug of a text: entities decoded, ASCII, lower case, hyphen-separated.

    Commas between digits are deleted (``1,000`` -> ``1000``); every other run of
    characters outside ``a-z0-9`` becomes one hyphen; hyphens at the ends are trimmed.
    Greek, Japanese kana and Korean are spelled in Latin letters, see ``romanise``. A text with no letter or digit that can be spelled in ASCII gets its UTF-8 code in
    hexadecimal, so that the slug of a text that isn't blank is never empty. Of a long code,
    the start and a hash of the whole stay, so that texts that only start alike differ.
    """
    text = decode_entities(c)
    s = romanise(F.lower(transliterate(text)))
    s = F.regexp_replace(s, r"(?<=[0-9]),(?=[0-9])", "")
    s = F.regexp_replace(s, r"[^a-z0-9]+", "-")
    s = F.regexp_replace(s, r"^-+|-+$", "")
    code = F.lower(F.hex(F.encode(strip_ws(text), "UTF-8")))
    short = F.when(F.length(code) <= CODE_SLUG_CHARS, code).otherwise(
        F.concat(F.substring(code, 1, CODE_SLUG_CHARS), F.lit("-"), F.md5(code.cast("binary"))))
    # nullif computes the slug once; a condition on it would compute it again.
    return F.coalesce(F.nullif(s, F.lit("")), short)


@lru_cache(maxsize=1)
def _ws_class() -> str:
    return regex_class(python_whitespace())


def strip_ws(c: ColumnOrName) -> Column:
    """Strip white space at both ends, Unicode spaces, tabs and no-break spaces included."""
    ws = _ws_class()
    return F.regexp_replace(_col(c), f"^{ws}+|{ws}+$", "")


def has_edge_ws(c: ColumnOrName) -> Column:
    ws = _ws_class()
    return _col(c).rlike(f"^{ws}|{ws}$")


def squeeze_double_spaces(c: ColumnOrName) -> Column:
    """Replace each pair of spaces by one, in a single left-to-right pass (3 -> 2)."""
    return F.replace(_col(c), F.lit("  "), F.lit(" "))


def wrap_paragraph(c: ColumnOrName) -> Column:
    """Wrap a text in ``<p>``...``</p>``; null stays null."""
    return F.concat(F.lit("<p>"), _col(c), F.lit("</p>"))


def clean_translation_text(c: ColumnOrName) -> Column:
    """Entity decoding followed by the double-space squeeze, as the translation import wants."""
    return squeeze_double_spaces(decode_entities(c))
