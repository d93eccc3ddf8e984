"""Character tables derived from the Unicode database of the running Python.

The tables are computed by rule (compatibility decomposition, then dropping combining
marks) instead of being written out, and feed Spark's ``translate`` and ``replace``.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

# Blocks whose characters have a compatibility decomposition to ASCII letters, digits or
# punctuation: Latin-1 and Latin Extended, combining marks, general punctuation through
# number forms, enclosed alphanumerics, Latin ligatures and full-width ASCII.
_DECOMPOSED_BLOCKS = [
    (0x00A0, 0x0250), (0x0300, 0x0370), (0x1E00, 0x1F00), (0x2000, 0x2190),
    (0x2460, 0x2500), (0xFB00, 0xFB07), (0xFF01, 0xFF5F),
]

# Latin letters that have no decomposition, with their usual ASCII spelling.
_LATIN_EXTRA = {
    "Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe", "ß": "ss", "ẞ": "SS",
    "Ø": "O", "ø": "o", "Đ": "D", "đ": "d", "Ð": "D", "ð": "d",
    "Ł": "L", "ł": "l", "Þ": "TH", "þ": "th", "Ħ": "H", "ħ": "h",
    "Ŧ": "T", "ŧ": "t", "ı": "i", "ĸ": "q", "Ŋ": "NG", "ŋ": "ng",
}

# Russian Cyrillic letters and a common Latin spelling for each (lower case; the
# upper-case forms are derived by capitalising).
_CYRILLIC = {
    "а": "a", "б": "b", "в": "v", "г": "g", "д": "d", "е": "e", "ё": "io", "ж": "zh",
    "з": "z", "и": "i", "й": "i", "к": "k", "л": "l", "м": "m", "н": "n", "о": "o",
    "п": "p", "р": "r", "с": "s", "т": "t", "у": "u", "ф": "f", "х": "kh", "ц": "ts",
    "ч": "ch", "ш": "sh", "щ": "shch", "ъ": "", "ы": "y", "ь": "", "э": "e", "ю": "iu",
    "я": "ia",
}


# Greek letters and a common Latin spelling for each.
_GREEK = dict(zip("αβγδεζηθικλμνξοπρσςτυφχψω",
                  "a v g d e z i th i k l m n x o p r s s t u f ch ps o".split()))

# Hiragana by consonant, in the order of the vowels a, i, u, e, o, then those that are spelled otherwise.
_KANA_ROWS = {
    "": "あいうえお", "k": "かきくけこ", "s": "さしすせそ", "t": "たちつてと", "n": "なにぬねの",
    "h": "はひふへほ", "m": "まみむめも", "r": "らりるれろ", "g": "がぎぐげご", "z": "ざじずぜぞ",
    "d": "だぢづでど", "b": "ばびぶべぼ", "p": "ぱぴぷぺぽ",
}
_KANA_EXTRA = {
    "し": "shi", "ち": "chi", "つ": "tsu", "ふ": "fu", "じ": "ji", "ぢ": "ji", "づ": "zu", "ゔ": "vu",
    "や": "ya", "ゆ": "yu", "よ": "yo", "わ": "wa", "を": "o", "ん": "n",
    "ぁ": "a", "ぃ": "i", "ぅ": "u", "ぇ": "e", "ぉ": "o",
}

#: Stand before the spelling of a small kana that merges with the syllable before it, and for one that doubles the next consonant.
GLIDE, DOUBLE = "\u0001", "\u0002"

#: Distance from a hiragana letter to its katakana.
_KATAKANA = 0x60

# Parts of a Korean syllable in the order of their codes, in the Revised Romanization.
HANGUL_INITIALS = "g,kk,n,d,tt,r,m,b,pp,s,ss,,j,jj,ch,k,t,p,h".split(",")
HANGUL_VOWELS = "a,ae,ya,yae,eo,e,yeo,ye,o,wa,wae,oe,yo,u,wo,we,wi,yu,eu,ui,i".split(",")
HANGUL_FINALS = ",k,k,k,n,n,n,t,l,k,m,l,l,l,p,l,m,p,p,t,t,ng,t,t,k,t,p,t".split(",")


@lru_cache(maxsize=1)
def greek_and_kana() -> dict[str, str]:
    """Latin spelling of each lower-case Greek letter, with or without accents, and of each kana."""
    spelled = {}
    for cp in [*range(0x0370, 0x0400), *range(0x1F00, 0x2000)]:
        base = unicodedata.normalize("NFKD", chr(cp))[0]
        if base in _GREEK:
            spelled[chr(cp)] = _GREEK[base]
    kana = {letter: consonant + vowel for consonant, row in _KANA_ROWS.items() for letter, vowel in zip(row, "aiueo")}
    kana |= _KANA_EXTRA | {"ゃ": f"{GLIDE}ya", "ゅ": f"{GLIDE}yu", "ょ": f"{GLIDE}yo", "っ": DOUBLE}
    for letter, latin in kana.items():
        spelled[letter] = spelled[chr(ord(letter) + _KATAKANA)] = latin
    # The mark of a long vowel isn't spelled.
    return spelled | {"ー": ""}


def _ascii_fold(ch: str) -> str | None:
    folded = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
    if folded == ch or not all(ord(c) < 128 for c in folded):
        return None
    return folded


@lru_cache(maxsize=1)
def transliteration() -> tuple[str, str, str, tuple[tuple[str, str], ...]]:
    """Return (from_chars, to_chars, deleted_chars, multi_char_pairs).

    ``from_chars``/``to_chars`` map one character to one ASCII character,
    ``deleted_chars`` are removed, and ``multi_char_pairs`` map one character to a
    longer ASCII spelling.
    """
    mapping: dict[str, str] = {}
    for lo, hi in _DECOMPOSED_BLOCKS:
        for cp in range(lo, hi):
            folded = _ascii_fold(chr(cp))
            if folded is not None:
                mapping[chr(cp)] = folded
    mapping.update(_LATIN_EXTRA)
    for lower, latin in _CYRILLIC.items():
        mapping[lower] = latin
        mapping[lower.upper()] = latin.capitalize()
    single_from, single_to, deleted, multi = [], [], [], []
    for ch, out in sorted(mapping.items()):
        if len(out) == 1:
            single_from.append(ch)
            single_to.append(out)
        elif not out:
            deleted.append(ch)
        else:
            multi.append((ch, out))
    return "".join(single_from), "".join(single_to), "".join(deleted), tuple(multi)


@lru_cache(maxsize=1)
def python_whitespace() -> str:
    """Every character Python's ``str.strip`` treats as white space."""
    return "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace())


def regex_class(chars: str) -> str:
    """A Java regex character class matching exactly ``chars``."""
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"
