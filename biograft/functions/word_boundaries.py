"""Tokenization by the word boundary rules of Unicode Standard Annex 29, as a single Java regex.

Apostrophes and periods between letters, and separators between digits, do not split a token
(``o'brien``, ``3.14``). Each ideograph, hiragana character and emoji is its own token. Runs of katakana
form a single token, as do runs of Southeast Asian scripts that need dictionary-based segmentation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# UAX #29 word break classes, expressed with the scripts and categories that Java supports.
_IDEOGRAPH = r"\p{IsHan}\p{IsHiragana}"
_KATAKANA = r"\p{IsKatakana}\u3031-\u3035\u309b\u309c\u30a0\u30fc\uff70"
_UNSPACED = r"\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}\p{IsTai_Viet}"
_LETTER = rf"[a-zA-Z[\p{{L}}\p{{Nl}}&&[^{_IDEOGRAPH}{_KATAKANA}{_UNSPACED}]]]"
_HEBREW = r"[\p{IsHebrew}&&\p{L}]"
_DIGIT = r"[\p{Nd}\u066b]"
_EXTEND = r"[\p{M}\uff9e\uff9f\x{1f3fb}-\x{1f3ff}[\p{Cf}&&[^\u200b]]]*+"
_CONNECTOR = r"[\p{Pc}\u202f]"
_MID_EITHER = r".'\u2018\u2019\u2024\ufe52\uff07\uff0e"
_MID_LETTER = rf"[{_MID_EITHER}:\u00b7\u0387\u055f\u05f4\u2027\ufe13\ufe55\uff1a]"
_MID_NUMBER = rf"[{_MID_EITHER},;\u037e\u0589\u060c\u060d\u066c\u07f8\u2044\ufe50\ufe54\uff0c\uff1b]"
_FLAG = r"[\x{1f1e6}-\x{1f1ff}]{2}"
_PICTOGRAPH = r"[\u2600-\u27bf\x{1f300}-\x{1faff}&&\p{So}]"

_ALPHANUMERIC = "|".join(
    [
        rf"{_HEBREW}{_EXTEND}(?:\"{_EXTEND}(?={_HEBREW})|')",
        rf"{_LETTER}{_EXTEND}(?:{_MID_LETTER}{_EXTEND}(?={_LETTER}))?+",
        rf"{_DIGIT}{_EXTEND}(?:{_MID_NUMBER}{_EXTEND}(?={_DIGIT}))?+",
    ]
)
_RUN = rf"(?:(?:{_ALPHANUMERIC})++|(?:[{_KATAKANA}]{_EXTEND})++)"
_CONNECTOR_RUN = rf"(?:{_CONNECTOR}{_EXTEND})++"

BOUNDED_WORD = "|".join(
    [
        rf"(?:(?<!{_CONNECTOR}){_CONNECTOR_RUN})?+{_RUN}(?:{_CONNECTOR_RUN}{_RUN}?+)*+",
        rf"[{_IDEOGRAPH}]{_EXTEND}",
        rf"(?:[[{_UNSPACED}]&&[\p{{L}}\p{{M}}]]{_EXTEND})++",
        _FLAG,
        rf"{_PICTOGRAPH}{_EXTEND}(?:(?<=\u200d){_PICTOGRAPH}{_EXTEND})*+",
    ]
)


def bounded_terms(text: Column | str) -> Column:
    """Tokenize text at Unicode word boundaries into lowercased terms, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(BOUNDED_WORD), 0)
