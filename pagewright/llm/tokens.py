"""Byte-level BPE token ids of whole texts.

Texts are encoded whole; nothing is kept between texts, so memory stays small.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache

import tiktoken
from tokenizers import Tokenizer

END_OF_TEXT = "<|endoftext|>"
#: Unicode white space; Python's own class also holds the separators U+001C to U+001F.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level vocabularies of this kind cut a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space this long overflows the stack of tiktoken's pattern search.
SPACE_RUN = 100_000
LONG_SPACE = re.compile(rf"\s{{{SPACE_RUN}}}")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class ByteEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids.

    Reads a vocabulary file of the tokenizers library and gives the ids that
    library gives; the merging itself is done by tiktoken, which is faster.
    """

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocab, merges = stored["model"]["vocab"], stored["model"]["merges"]
        if any(vocab[left + right] != 256 + rank for rank, (left, right) in enumerate(merges)):
            raise ValueError(f"{path}: ids do not follow the order of the merges")
        letters = {letter: byte for byte, letter in byte_letters().items()}
        self.mark = next(t["id"] for t in stored["added_tokens"] if t["content"] == END_OF_TEXT)
        self.encoding = tiktoken.Encoding(
            path, pat_str=SPLIT, special_tokens={},
            mergeable_ranks={bytes(letters[c] for c in token): i for token, i in vocab.items()})

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text has none. The end-of-text marker is one id."""
        ids = array("I")
        if text and len(text) > SPACE_RUN and LONG_SPACE.search(text):
            ids.extend(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids)
            return ids.tobytes()
        for part, plain in enumerate((text or "").split(END_OF_TEXT)):
            if part:
                ids.append(self.mark)
            ids.extend(self.encoding.encode_ordinary(plain))
        return ids.tobytes()


@cache
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder of one vocabulary file, shared by all tasks of a worker."""
    return ByteEncoder(path)


def vocabulary_path(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
