"""Cut texts into the words that a BPE tokenizer merges one by one.

Merges never cross such a word, so the ids of a text are those of its words in order, and the
ids of a word need to be found only once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import cache

import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers cut a text when their file gives no pattern.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Anything but the Latin characters that every library classes and lower-cases alike. For
#: those, letters and digits can be listed, and the standard ``re`` cuts several times faster.
UNUSUAL = re.compile(r"[^\t\n\r\x20-\x7E¡-¬®-ſ]")
LATIN = {r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-ſ", r"\p{N}": "0-9²³¹¼-¾"}
#: Words whose ids a worker remembers. Frequent ones come early; later ones are merged anew.
REMEMBERED = 300_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer's JSON file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordCutter:
    """Gives the words of a text as ``tokenizer`` itself would cut it."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self._special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        steps = [config["pre_tokenizer"], *config["pre_tokenizer"].get("pretokenizers", [])]
        patterns = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        pattern = patterns[0] if patterns else BYTE_LEVEL_PATTERN
        self._words = re.compile(re.sub(r"\\p\{[LN]\}", lambda m: LATIN[m[0]], pattern))
        self._lower = "Lowercase" in json.dumps(config["normalizer"])

    def _ordinary(self, text: str) -> list[str]:
        if not UNUSUAL.search(text):
            return self._words.findall(text.lower() if self._lower else text)
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def cut(self, text: str) -> list[str]:
        """Words in order; special tokens that stand in the text are words of their own."""
        if not self._special.search(text):
            return self._ordinary(text)
        words, at = [], 0
        for match in self._special.finditer(text):
            words += [*self._ordinary(text[at:match.start()]), match[0]]
            at = match.end()
        return words + self._ordinary(text[at:])

    def merge(self, word: str) -> list[int]:
        """Ids of one word, by the tokenizer's merges."""
        return self.tokenizer.encode(word, add_special_tokens=False).ids


class TextEncoder:
    """Ids of whole texts. The ids of a word are looked up once and then remembered."""

    def __init__(self, cutter: WordCutter, look_up: Callable[[str], list[int]]):
        self._cutter, self._look_up = cutter, look_up
        self._known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 16-bit numbers; null counts as an empty text."""
        known, out = self._known, []
        for word in self._cutter.cut(text or ""):
            ids = known.get(word)
            if ids is None:
                ids = array("H", self._look_up(word)).tobytes()
                if len(known) < REMEMBERED:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


def _token_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteLevelCutter(WordCutter):
    """Merges words several times faster, for a byte-level vocabulary whose ids follow the order of its merges."""

    def __init__(self, definition: str):
        super().__init__(definition)
        to_byte = _token_bytes()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in json.loads(definition)["model"]["vocab"].items()
                 if token not in self.special}
        self._merges = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def merge(self, word: str) -> list[int]:
        return [self.special[word]] if word in self.special else self._merges.encode_ordinary(word)


@cache
def word_cutter(kind: type[WordCutter], definition: str) -> WordCutter:
    """One cutter for each Python worker; building one takes part of a second."""
    return kind(definition)


@cache
def byte_level_encoder(definition: str) -> TextEncoder:
    """One encoder for each Python worker, so that words stay remembered between tasks."""
    cutter = word_cutter(ByteLevelCutter, definition)
    return TextEncoder(cutter, cutter.merge)
