"""Pre-tokenize texts into words for BPE, using a transducer over character classes.

Words are runs of letters, digits or other visible characters, plus the English contractions
``'s 't 're 've 'm 'll 'd``. Two modes are supported. If whitespace is kept, a space attaches to the
next word and other whitespace forms separate words. If it is dropped, each digit is a separate word.
"""

import sys
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from biograft.llm.batches import lengths_to_offsets
from biograft.llm.transducer import Transducer

Kind = IntEnum(
    "Kind", "END SPACE WHITE DIGIT OTHER APOSTROPHE LETTER STMD RV E L", start=0
)
_State = IntEnum(
    "_State",
    "START LETTERS DIGITS OTHERS SPACE WHITE APOSTROPHE WANTS_E WANTS_L",
    start=0,
)

# Bit flags emitted by a transition: a word starts at the current character, or at the previous one.
_HERE, _BEFORE = 1, 2


@dataclass(frozen=True)
class WordSplitter:
    """A pre-tokenizer backed by a transducer that flags word starts.

    ``kinds`` maps code points to character classes. ``kept`` filters words by the class of their first character.
    """

    kinds: np.ndarray
    transducer: Transducer
    kept: np.ndarray

    def split(self, texts: list[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Split texts into a flat array of UTF-8 words and return it with each text's start offset."""
        joined = "\0".join([*texts, ""])
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        kinds = self.kinds.take(np.frombuffer(joined.encode("utf-32-le"), np.int32))
        kinds[text_offsets[1:] - 1] = Kind.END
        flags = self.transducer.run(kinds)
        is_word_start = (flags & _HERE) != 0
        is_word_start[:-1] |= (flags[1:] & _BEFORE) != 0
        word_starts = np.flatnonzero(is_word_start)

        data = joined.encode()
        byte_offsets = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        buffers = [
            None,
            pa.py_buffer(np.append(byte_offsets[word_starts], len(data))),
            pa.py_buffer(data),
        ]
        keep_mask = self.kept[kinds[word_starts]]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_starts), buffers
        ).filter(keep_mask)
        return words, np.searchsorted(word_starts[keep_mask], text_offsets)


def compile_splitter(keeps_white_space: bool) -> WordSplitter:
    """Build a word splitter for the given whitespace mode."""
    table = np.array(
        [
            [_transition(state, kind, keeps_white_space) for kind in Kind]
            for state in _State
        ],
        np.intp,
    )
    dropped_kinds = (
        [Kind.END] if keeps_white_space else [Kind.END, Kind.SPACE, Kind.WHITE]
    )
    transducer = Transducer(table[..., 0].copy(), table[..., 1].astype(np.int8))
    return WordSplitter(
        _build_kind_lookup(),
        transducer,
        np.array([kind not in dropped_kinds for kind in Kind]),
    )


def _transition(
    state: _State, kind: Kind, keeps_white_space: bool
) -> tuple[_State, int]:
    contractions = {
        (_State.APOSTROPHE, Kind.STMD): _State.START,
        (_State.APOSTROPHE, Kind.RV): _State.WANTS_E,
        (_State.APOSTROPHE, Kind.L): _State.WANTS_L,
        (_State.WANTS_E, Kind.E): _State.START,
        (_State.WANTS_L, Kind.L): _State.START,
    }
    if (state, kind) in contractions:
        return contractions[state, kind], 0
    if state == _State.APOSTROPHE:
        return _transition(_State.OTHERS, kind, keeps_white_space)
    if state in (_State.WANTS_E, _State.WANTS_L):
        next_state, flags = _transition(_State.LETTERS, kind, keeps_white_space)
        return next_state, flags | _BEFORE
    if kind == Kind.END:
        return _State.START, _HERE
    if kind in (Kind.SPACE, Kind.WHITE):
        next_state = (
            _State.SPACE if kind == Kind.SPACE and keeps_white_space else _State.WHITE
        )
        return next_state, 0 if state in (_State.SPACE, _State.WHITE) else _HERE
    if kind == Kind.DIGIT and not keeps_white_space:
        return _State.START, _HERE

    run_state = (
        _State.LETTERS
        if kind >= Kind.LETTER
        else _State.DIGITS if kind == Kind.DIGIT else _State.OTHERS
    )
    if state == run_state:
        return run_state, 0
    if state == _State.SPACE:
        return run_state, _BEFORE
    return _State.APOSTROPHE if kind == Kind.APOSTROPHE else run_state, _HERE | (
        _BEFORE if state == _State.WHITE else 0
    )


@cache
def _build_kind_lookup() -> np.ndarray:
    """Classify every code point with the ``tokenizers`` regex engine, whose Unicode version may differ from Python's."""
    kinds = np.full(sys.maxunicode + 1, Kind.OTHER, np.uint8)
    scalar_values = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    for kind, exclude_pattern in (
        (Kind.LETTER, r"\P{L}+"),
        (Kind.DIGIT, r"\P{N}+"),
        (Kind.WHITE, r"\S+"),
    ):
        char_filter = normalizers.Replace(Regex(exclude_pattern), "")
        for batch in np.array_split(scalar_values, 64):
            matching_chars = char_filter.normalize_str(
                batch.tobytes().decode("utf-32-le")
            )
            kinds[np.frombuffer(matching_chars.encode("utf-32-le"), np.int32)] = kind
    overrides = {
        " ": Kind.SPACE,
        "'": Kind.APOSTROPHE,
        "stmd": Kind.STMD,
        "rv": Kind.RV,
        "e": Kind.E,
        "l": Kind.L,
    }
    for characters, kind in overrides.items():
        kinds[list(characters.encode())] = kind
    return kinds
