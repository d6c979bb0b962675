"""A byte-level BPE tokenizer file, compiled into the finite-state tables that tasks run.

The file is read once where the job is planned. The tables travel to the executors with the tasks;
their size is fixed by the vocabulary, about 10 MB for 50,000 merges.
"""

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import normalizers

from biograft.llm.batches import slice_by_size, lengths_to_offsets
from biograft.llm.merge_automaton import (
    MergeAutomaton,
    compile_merges,
    build_token_emitter,
)
from biograft.llm.word_splitter import WordSplitter, compile_splitter

# The two ways of preparing a text that are supported, as tokenizer files state them.
_BYTE_LEVEL_CONFIG = (
    None,
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
)
_LOWERCASE_WORD_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
)
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_MATCHING = ("single_word", "lstrip", "rstrip", "normalized")

# Latin, basic Cyrillic, punctuation, ideographs and Hangul syllables are composed and cased alike in every Unicode
# version, so Python may fold them.
_UNSTABLE_UNICODE_CHARACTER = re.compile(
    r"[^\u0000-\u02ff\u0400-\u045f\u2010-\u2027\u4e00-\u9fff\uac00-\ud7a3]"
)

# A long text is cut about this often, at places where a word ends whatever stands around them.
_STRETCH_CHARACTERS = 250_000
_WORD_END = re.compile(r"\S(?=[ \t\r\n])")


@dataclass(frozen=True)
class _Segments:
    """Texts cut at special tokens, and long ones also between words.

    ``specials`` has the id that follows each stretch, or -1, and ``text_offsets`` the first stretch of each text.
    """

    stretches: list[str]
    specials: np.ndarray
    text_offsets: list[int]

    def portions(self) -> list[list[str]]:
        """The stretches in groups that are small enough to be worked on at once."""
        return [
            self.stretches[part]
            for part in slice_by_size(list(map(len, self.stretches)))
        ] or [[]]

    def tokens_before_texts(self, counts: np.ndarray) -> np.ndarray:
        """From the ordinary tokens in each stretch to all tokens before each text."""
        return lengths_to_offsets(counts + (self.specials >= 0))[self.text_offsets]


@dataclass(frozen=True)
class _TracedSegments:
    """Stretches of text after the merge automaton has read each distinct word once.

    ``words`` numbers the words of all stretches by their place between the ``boundaries`` on the ``tape``.
    """

    tape: np.ndarray
    boundaries: np.ndarray
    words: pa.Array
    stretch_offsets: np.ndarray

    def spread(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Values given per distinct word, laid out in the order of the text, and where each stretch begins."""
        in_order = pa.LargeListArray.from_arrays(offsets, values).take(self.words)
        return (
            in_order.values.to_numpy(),
            in_order.offsets.to_numpy()[self.stretch_offsets],
        )


@dataclass(frozen=True)
class Tokenizer:
    """Encodes and counts batches as the ``tokenizers`` library does when no special tokens are added.

    The string of a special token within a text is that token. ``byte_tokens`` has each byte's
    token within a word and at its end, and ``labels`` the bytes that each token stands for.
    """

    splitter: WordSplitter
    automaton: MergeAutomaton
    byte_tokens: np.ndarray
    labels: pa.LargeBinaryArray
    specials: dict[str, int]
    folds_case: bool

    def encode(self, texts: list[str]) -> pa.LargeListArray:
        """The token ids of each text."""
        cut = self._cut(texts)
        ids, counts = map(
            np.concatenate, zip(*map(self._encode_stretches, cut.portions()))
        )
        special = cut.specials >= 0
        ids = np.insert(ids, np.cumsum(counts)[special], cut.specials[special])
        return pa.LargeListArray.from_arrays(cut.tokens_before_texts(counts), ids)

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text, from the emitted counts of chunks; no id list is built."""
        cut = self._cut(texts)
        return np.diff(
            cut.tokens_before_texts(
                np.concatenate(list(map(self._count_stretches, cut.portions())))
            )
        )

    def _encode_stretches(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        traced = self._trace(stretches)
        lengths = self.automaton.lengths.take(traced.tape)
        token_ends = np.flatnonzero(
            build_token_emitter(lengths.max()).run(lengths[::-1])[::-1] != 0
        )
        ids, offsets = traced.spread(
            traced.tape[token_ends], np.searchsorted(token_ends, traced.boundaries)
        )
        return ids, np.diff(offsets)

    def _count_stretches(self, stretches: list[str]) -> np.ndarray:
        traced = self._trace(stretches)
        lengths, offsets = traced.spread(
            self.automaton.lengths.take(traced.tape), traced.boundaries
        )
        return -np.diff(
            build_token_emitter(lengths.max(initial=0)).totals_before(
                lengths[::-1], len(lengths) - offsets
            )
        )

    def _trace(self, stretches: list[str]) -> _TracedSegments:
        words, stretch_offsets = self.splitter.split(
            list(map(_normalize_text, stretches)) if self.folds_case else stretches
        )
        numbered = words.dictionary_encode()
        offsets = lengths_to_offsets(pc.binary_length(numbered.dictionary).to_numpy())
        data = np.frombuffer(
            numbered.dictionary.buffers()[2] or b"", np.uint8, offsets[-1]
        )
        tokens = self.byte_tokens[0].take(data)
        tokens[offsets[1:] - 1] = self.byte_tokens[1].take(data[offsets[1:] - 1])
        tape = np.insert(tokens, offsets, self.automaton.boundary)
        self.automaton.trace(tape)
        return _TracedSegments(
            tape, offsets + np.arange(len(offsets)), numbered.indices, stretch_offsets
        )

    def _cut(self, texts: list[str]) -> _Segments:
        choices = "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
        stretches, specials, text_offsets = [], [], [0]
        for parts in map(re.compile(f"({choices or '(?!)'})").split, texts):
            for ordinary, special in zip_longest(parts[::2], parts[1::2]):
                start = 0
                while word_end := _WORD_END.search(
                    ordinary, start + _STRETCH_CHARACTERS
                ):
                    stretches.append(ordinary[start : (start := word_end.end())])
                    specials.append(-1)
                stretches.append(ordinary[start:])
                specials.append(self.specials.get(special, -1))
            text_offsets.append(len(stretches))
        return _Segments(stretches, np.array(specials, np.int32), text_offsets)


def decode_ids(
    labels: pa.LargeBinaryArray, ids: pa.ListArray | pa.LargeListArray
) -> list[str]:
    """The labels along each path of ids, joined. Null lists are empty; null and unknown ids spell nothing."""
    flat = ids.flatten().fill_null(-1).to_numpy()
    emitted = labels.take(
        np.where((flat >= 0) & (flat < len(labels)), flat, len(labels) - 1)
    )
    paths = pa.LargeListArray.from_arrays(
        lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), emitted
    )
    joined = pc.binary_join(paths, pa.scalar(b"", pa.large_binary()))
    return [data.decode(errors="replace") for data in joined.to_pylist()]


def _normalize_text(text: str) -> str:
    if _UNSTABLE_UNICODE_CHARACTER.search(text):
        return normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str(text)
    return text.lower()


def get_tokenizer_path(name: str) -> str:
    """The path of a file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Compile a JSON file of the ``tokenizers`` library. A set-up that cannot be matched exactly raises an error."""
    with open(path, encoding="utf-8") as file:
        return _compile_tokenizer(file.read())


@lru_cache(maxsize=2)
def _compile_tokenizer(definition: str) -> Tokenizer:
    settings = json.loads(definition)
    model = settings["model"]
    added = settings["added_tokens"]
    preparation = (settings["normalizer"], settings["pre_tokenizer"])
    if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
        raise ValueError(
            f"The model must be BPE without {', '.join(_UNSUPPORTED_OPTIONS)}"
        )
    if preparation not in (_BYTE_LEVEL_CONFIG, _LOWERCASE_WORD_CONFIG):
        raise ValueError(f"Unsupported normalizer and pre-tokenizer: {preparation}")
    if any(token[option] for token in added for option in _UNSUPPORTED_MATCHING):
        raise ValueError(f"Added tokens may not use {', '.join(_UNSUPPORTED_MATCHING)}")

    vocabulary = model["vocab"]
    word_end = model["end_of_word_suffix"] or ""
    alphabet = _build_byte_alphabet()
    byte_tokens = np.array(
        [[vocabulary[letter + end] for letter in alphabet] for end in ("", word_end)],
        np.int32,
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    ]
    specials = {token["content"]: token["id"] for token in added}

    size = max([*vocabulary.values(), *specials.values()]) + 1
    labels, lengths = [b""] * (size + 1), [1] * size
    for byte, (within, closing) in enumerate(byte_tokens.T):
        labels[closing] = bytes([byte]) + b" "
        labels[within] = bytes([byte])
    for left, right, merged in merges:
        labels[merged], lengths[merged] = (
            labels[left] + labels[right],
            lengths[left] + lengths[right],
        )
    for content, token in specials.items():
        labels[token] = content.encode()

    folds_case = preparation == _LOWERCASE_WORD_CONFIG
    splitter = compile_splitter(keeps_white_space=not folds_case)
    automaton = compile_merges(merges, lengths)
    return Tokenizer(
        splitter,
        automaton,
        byte_tokens,
        pa.array(labels, pa.large_binary()),
        specials,
        folds_case,
    )


def _build_byte_alphabet() -> list[str]:
    """The character that spells each byte in a vocabulary: itself if visible, else the next from U+0100 on."""
    substitutes = map(chr, range(256, 512))
    return [
        letter if letter.isprintable() and letter != " " else next(substitutes)
        for letter in map(chr, range(256))
    ]
