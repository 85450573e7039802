"""Token ids of whole texts from a word-level tokenizer file, each word encoded once while it is remembered."""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata

from cutover.llm.common import shared_in_worker

#: End-of-document id that closes every document.
END_ID = 2
#: Words held at most. Half of them are words met lately; when that half is full, it replaces the other one.
KNOWN_WORDS = 200_000
#: ASCII marks that a tokenizer with word splitting always parts from a letter or digit before them.
_MARKS = b".,;:!?*#$%&"
#: Rules that leave a word of letters in one piece and change nothing but its case.
_LETTERS_STAY = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}
#: Words of letters that have one form only in Unicode and one small letter each.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: The characters that stand for the bytes 0 to 255 in a byte-level vocabulary, where they aren't the Latin-1 ones.
_BYTE_CHARS = {byte: 256 + n for n, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


def default_tokenizer_file() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _WordIds(dict):
    """Ids of words, found when they are first asked for."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        with open(tokenizer_file, encoding="utf-8") as file:
            rules = json.load(file)
        self._letters_stay = all(rules[part] == rule for part, rule in _LETTERS_STAY.items()) and not any(
            token["content"].isalpha() for token in rules["added_tokens"]
        )
        self._earlier: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self._earlier.get(word)
        if ids is None:
            core, marks = _split_marks(word)
            ids = (self.get(core) or self._encode(core)) + self[marks] if marks else self._encode(word)
        if len(self) >= KNOWN_WORDS // 2:
            self._earlier = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _encode(self, word: bytes) -> bytes:
        piece = None
        if self._letters_stay:
            if word.isalpha():  # ASCII only
                piece = word.lower().decode()
            elif not word.isascii() and _LETTERS.fullmatch(text := word.decode()):
                piece = text.lower().encode().decode("latin-1").translate(_BYTE_CHARS)
        if piece is None:
            ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
        else:
            ids = [token.id for token in self._model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across ASCII white space.

    Such a tokenizer gives a text the ids of its words in order. A text then costs one dictionary
    lookup a word, and only words not met lately go through the tokenizer. Where its rules leave words
    of letters whole, these go to its model directly, which saves most of their time. Results are the
    bytes of the ids as little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_file: str):
        self._known = _WordIds(tokenizer_file)

    def __call__(self, text: bytes | None) -> bytes:
        """Ids of one UTF-8 text; None counts as empty."""
        return b"".join(map(self._known.__getitem__, (text or b"").split()))


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder a Python worker, so that tasks of a stage run there in turn share the words it knows."""
    return shared_in_worker(f"words of {tokenizer_file}", lambda: WordEncoder(tokenizer_file))


def _split_marks(word: bytes) -> tuple[bytes, bytes]:
    """A word as letters or digits and the marks behind them, where both encode separately."""
    core = word.rstrip(_MARKS)
    if core.isalnum() or not core.isascii() and core[-1:].isalnum():  # ASCII only
        return core, word[len(core) :]
    # Some letters end in a combining mark once they are normalised, and marks behind them join that one.
    if core and core[-1] >= 0x80 and unicodedata.normalize("NFC", core.decode()[-1].lower())[-1].isalpha():
        return core, word[len(core) :]
    return word, b""
