"""Exact BPE by dynamic programming over prefixes.

Every prefix of a word has one BPE encoding, so it has one last token. Given
the last tokens of all shorter prefixes, the last token of a prefix is the
only token that (a) ends there and (b) may follow the last token of what
stands before it: the pair, merged on its own, must stay as these two tokens.
An automaton over the vocabulary lists the tokens ending at each position.
Following the back-pointers from the end gives the ids, without merging the
word pair by pair.

Written for vocabularies whose last symbol of a word carries an end mark and
whose words are cut by the vocabulary's own split pattern: lower case, single
digits, runs of letters or of other signs.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import cache, lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pagewright.llm.staging import whole_texts
from pagewright.llm.tokens import SPACE, byte_letters

#: Stands for the token before a word; vocabularies of this kind have fewer ids.
START = 0xFFFF
#: Text of ASCII characters and Latin letters that normalisation leaves alone.
LATIN = re.compile("[\x00-\x7fÀ-ÖØ-öø-ÿ]*")
#: Characters whose words are held at once.
AT_ONCE = 1 << 20


class Remembered(dict):
    """What ``make`` returned for each key, for the keys in recent use; long texts are not kept.

    At most ``limit`` entries are held: the younger half, and an older half
    from which entries in use move on.
    """

    def __init__(self, limit: int):
        super().__init__()
        self.half, self.older = limit // 2, {}

    def make(self, key):
        raise NotImplementedError

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if not isinstance(key, str) or len(key) <= 64:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class Followers(Remembered):
    """Whether one token may follow another, by ``left << 16 | right``."""

    def __init__(self, limit: int, test: Callable[[int, int], bool]):
        super().__init__(limit)
        self.test = test

    def make(self, key: int) -> bool:
        return self.test(key >> 16, key & 0xFFFF)


class WordEncoder(Remembered):
    """Ids of a word as the split pattern cuts it, by word."""

    def __init__(self, path: str):
        super().__init__(500_000)
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        self.mark = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        merges = [(self.vocab[left], self.vocab[right]) for left, right in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        #: How each longer token is made: rank of its merge, and the two tokens it joins.
        self.made = {self.vocab["".join(pair)]: (rank, merges[rank])
                     for rank, pair in reversed(list(enumerate(model["merges"])))}
        self.edges = [lru_cache(None)(partial(self._edge, side=side)) for side in (0, 1)]
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        names = {i: token for token, i in (self.vocab | self.special).items()}
        self.names = pa.array([names.get(i, "") + " " for i in range(max(names) + 1)], pa.large_string())
        self.letters = byte_letters()
        split = stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split.replace(r"\s", SPACE))
        # The same for lower-case Latin text, in the faster library.
        self.latin_split = re.compile(split.replace(r"\s", "\t-\r ").replace(r"\p{L}", "a-zß-öø-ÿ").replace(r"\p{N}", "0-9"))
        self.specials = regex.compile("|".join(map(regex.escape, self.special)))
        # Inside the automaton the end mark is one character that no vocabulary letter uses.
        self.tokens = ahocorasick.Automaton()
        for token, i in self.vocab.items():
            key = token[:-len(self.mark)] + "\n" if token.endswith(self.mark) else token
            self.tokens.add_word(key, (len(key) - 1, i))
        self.tokens.make_automaton()
        self.follows = Followers(1 << 19, self._may_follow)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stood at one edge (0 left, 1 right) of a token while it was merged.

        From the single letter to the token itself, each with the rank of the
        merge that used it up.
        """
        chain, used = [], float("inf")
        while True:
            chain.append((token, used))
            if token not in self.made:
                return chain[::-1]
            used, parts = self.made[token]
            token = parts[side]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are what BPE makes of their joined letters.

        Both grow as they would alone, lowest rank first, unless a merge across
        the border comes before the next merge on either side.
        """
        if left == START:
            return True
        lefts, rights = self.edges[1](left), self.edges[0](right)
        i = j = 0
        while True:
            (a, a_used), (b, b_used) = lefts[i], rights[j]
            across = self.ranks.get((a, b))
            # Of equal ranks the leftmost merge comes first.
            if across is not None and across < a_used and across <= b_used:
                return False
            if a_used == b_used == float("inf"):
                return True
            if a_used <= b_used:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> list[int]:
        """Ids of one piece of the split pattern."""
        letters = word if word.isascii() and word.isprintable() else "".join([self.letters[b] for b in word.encode()])
        # The last letter and its end mark are one symbol, so no token is the mark alone.
        last: list[int | None] = [START, *[None] * (len(letters) + 1)]
        sizes, follows, found = [0] * len(last), self.follows, -1
        for at, (back, token) in self.tokens.iter(letters + "\n"):
            # Once the only fitting token of a prefix is known, the shorter ones need no test.
            if at != found:
                before = last[at - back]
                if before is not None and follows[before << 16 | token]:
                    found = at
                    last[at + 1], sizes[at + 1] = token, back + 1
        ids, at = [], len(letters) + 1
        while at:
            ids.append(last[at])
            at -= sizes[at]
        return ids[::-1]

    def make(self, key: str) -> bytes:
        return array("I", [self.special[key]] if key in self.special else self.encode_word(key)).tobytes()

    def words(self, text: str) -> list[str]:
        """The special tokens of a text, and its other words in the form in which they are encoded."""
        found, at = [], 0
        for special in self.specials.finditer(text) if "<|" in text else ():
            found += [*self._plain(text[at:special.start()]), special[0]]
            at = special.end()
        return found + self._plain(text[at:])

    def _plain(self, text: str) -> list[str]:
        if LATIN.fullmatch(text):
            return self.latin_split.findall(text.lower())
        # A capital sigma becomes the same small letter wherever it stands.
        return self.split.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Ids (little-endian unsigned 32-bit) of whole texts, and the UTF-8 texts they decode to.

        Equal words are looked up once for all the texts; Arrow puts the ids together.
        """
        words, ends = [], [0]
        for text in texts:
            words += self.words(text)
            ends.append(len(words))
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        del words
        of_words = pa.array(map(self.__getitem__, coded.dictionary.to_numpy(zero_copy_only=False)), pa.large_binary(), size=len(coded.dictionary))
        ids, at = joined(of_words.take(coded.indices), ends)
        names, names_at = joined(self.names.take(pa.array(np.frombuffer(ids, np.uint32))), [end // 4 for end in at])
        # Every name is followed by a blank, the last one of a text too.
        return [(bytes(ids[at[k]:at[k + 1]]), bytes(names[names_at[k]:max(names_at[k + 1] - 1, names_at[k])])) for k in range(len(texts))]


def joined(values: pa.LargeBinaryArray, at: list[int]) -> tuple[memoryview, list[int]]:
    """The bytes of all values one after the other, and where the values with the given numbers start."""
    if not len(values):
        return memoryview(b""), [0] * len(at)
    return memoryview(values.buffers()[2]), np.frombuffer(values.buffers()[1], np.int64)[at].tolist()


def pieces(text: str) -> Iterator[str]:
    """A text in parts of about ``AT_ONCE`` characters, cut where a blank follows, which no word crosses."""
    start = 0
    while len(text) - start > AT_ONCE:
        end = text.find(" ", start + AT_ONCE)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of one vocabulary file, shared by all tasks of a worker."""
    return WordEncoder(path)


def encode_and_decode(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Add the BPE ids of every text and the text that they decode to.

    ``ids`` is binary (little-endian unsigned 32-bit integers), ``decoded`` the
    blank-joined token texts. A null or empty text has no ids and decodes to an
    empty text. Columns already called ``ids`` or ``decoded`` are replaced.
    """

    def encode(texts: pa.Array) -> pa.Array:
        encoder, found, some, size = word_encoder(tokenizer), [], [], 0
        for text in texts:
            text = text.as_py() or ""
            some.append(text)
            size += len(text)
            if size > AT_ONCE:
                found += encoder.encode(some[:-1])
                parts = [encoder.encode([piece])[0] for piece in pieces(text)]
                found.append((b"".join([ids for ids, _ in parts]), b" ".join([names for _, names in parts if names])))
                some, size = [], 0
        found += encoder.encode(some)
        return pa.StructArray.from_arrays([pa.array([ids for ids, _ in found], pa.binary()),
                                           pa.array([names for _, names in found], pa.binary()).cast(pa.string())], names=["ids", "decoded"])

    coded = whole_texts(docs).withColumn("_c", arrow_udf(encode, "ids binary, decoded string")(F.col(text_col)))
    return coded.withColumns({"ids": F.col("_c.ids"), "decoded": F.col("_c.decoded")}).drop("_c")
