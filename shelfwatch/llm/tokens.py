"""Token ids of whole text columns, encoding each distinct stretch of text once.

Byte-pair tokenizers work on the pieces that their split pattern finds, and no
piece spans a white-space gap from the left or the step from a letter to a
full stop or comma.  Texts are cut there, equal stretches are grouped by Arrow,
and only stretches not seen before go through the tokenizer.  A stretch of plain
letters is one piece by itself, so it goes straight to the tokenizer's model.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shelfwatch.llm.words import flat, ranges

# Distinct stretches that a process remembers; past it, it starts afresh.
REMEMBERED = 1_200_000

# Texts are encoded in parts of about this many bytes.
ENCODE_BYTES = 4 << 20

# What a byte can be, as bits.
_GAP, _PLAIN, _LETTER, _STOP, _LEAD, _LATIN = 1, 2, 4, 8, 16, 32
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, *range(0x09, 0x0E)]] |= _GAP
_KINDS[0x21:0x7F] |= _PLAIN  # ASCII that is no white space
_KINDS[ord("a"):ord("z") + 1] |= _LETTER
_KINDS[ord("A"):ord("Z") + 1] |= _LETTER
_KINDS[[ord("."), ord(",")]] |= _STOP
_KINDS[0xC3] |= _LEAD  # first byte of the letters U+00C0 to U+00FF
_KINDS[0x80:0xC0] |= _LATIN  # and their second bytes
_KINDS[[0x97, 0xB7]] &= ~np.uint8(_LATIN)


_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def byte_names() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable ones as themselves, the rest in order from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + k) for k, b in enumerate(rest)}


def _letter_reader(tokenizer) -> Callable[[str], list[int] | None]:
    """Ids of a space and letters, or of letters alone, if the tokenizer is known to keep them in one piece; else None."""
    spec = json.loads(tokenizer.to_str())
    normalizer, splitter = spec["normalizer"], spec["pre_tokenizer"] or {}
    parts = splitter.get("pretokenizers", [splitter])
    names, tokenize = byte_names(), tokenizer.model.tokenize
    if normalizer is None and len(parts) == 1 and parts[0].get("type") == "ByteLevel" and parts[0]["use_regex"] and not parts[0]["add_prefix_space"]:
        space, fold = names[0x20], str
    elif (normalizer and [n["type"] for n in normalizer.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
          and [p["type"] for p in parts] == ["Split", "ByteLevel"] and parts[0]["invert"] and parts[0]["behavior"] == "Removed"
          and r"|[\p{L}]+|" in parts[0]["pattern"].get("Regex", "")):
        space, fold = "", str.lower
    else:
        return lambda stretch: None

    def read(stretch: str) -> list[int] | None:
        word = stretch[1:] if stretch[0] == " " else stretch
        if not _LETTERS.fullmatch(word):
            return None
        written = fold(word)
        if not written.isascii():
            written = written.encode().decode("latin-1").translate(names)
        return [t.id for t in tokenize(written if word is stretch else space + written)]

    return read


class StretchEncoder:
    """Ids of ``tokenizers`` files for Arrow text columns, without special tokens added."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.read_letters = _letter_reader(self.tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.bounds = np.zeros(1 << 14, np.int64)

    def _number(self, stretches: list[bytes]) -> np.ndarray:
        """The number of each stretch among the remembered ones; new ones are encoded."""
        if len(self.known) > REMEMBERED:
            self._forget()
        numbers = list(map(self.known.get, stretches))
        if None in numbers:
            missing = [k for k, number in enumerate(numbers) if number is None]
            new = [stretches[k] for k in missing]
            count = len(self.known)
            texts = [s.decode() for s in new]
            encoded = list(map(self.read_letters, texts))
            others = [k for k, ids in enumerate(encoded) if ids is None]
            for k, found in zip(others, self.tokenizer.encode_batch_fast([texts[k] for k in others], add_special_tokens=False)):
                encoded[k] = found.ids
            ends = self.bounds[count] + np.cumsum([len(e) for e in encoded])
            while len(self.bounds) < count + len(new) + 1:
                self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
            while len(self.ids) < ends[-1]:
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.bounds[count]:ends[-1]] = [i for e in encoded for i in e]
            self.bounds[count + 1:count + len(new) + 1] = ends
            for number, k in enumerate(missing, count):
                self.known[stretches[k]] = numbers[k] = number
        return np.array(numbers, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column in order, and the offset of each text's ids."""
        data, offsets = flat(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        kinds = _KINDS[data]
        before, after = kinds[:-1], kinds[1:]
        latin = np.zeros(len(data), bool)  # the last byte of such a letter
        latin[1:] = ((before & _LEAD) != 0) & ((after & _LATIN) != 0)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (((after & _GAP) != 0) & (((before & _PLAIN) != 0) | latin[:-1])
                     | ((after & _STOP) != 0) & (((before & _LETTER) != 0) | latin[:-1]))
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        column = pa.BinaryArray.from_buffers(
            pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])
        grouped = column.dictionary_encode()
        numbers = self._number(grouped.dictionary.to_numpy(zero_copy_only=False).tolist())[grouped.indices.to_numpy()]
        starts = self.bounds[numbers]
        lengths = self.bounds[numbers + 1] - starts
        sums = np.append(0, np.cumsum(lengths))
        return self.ids[ranges(starts, lengths)], sums[np.searchsorted(edges, offsets)]


def encode_with_end(path: str, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every text followed by ``end_id``, and the offset of each text's ids."""
    ids, offsets = encoder(path).encode(texts)
    return np.insert(ids, offsets[1:], np.uint32(end_id)), offsets + np.arange(len(offsets))


_encoders: dict[str, StretchEncoder] = {}


def encoder(path: str) -> StretchEncoder:
    """The encoder of this process for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = StretchEncoder(path)
    return _encoders[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
