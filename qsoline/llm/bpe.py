"""Byte-level BPE: text to token ids and back.

Text is split into words the way the vocabulary was trained on.  A word's bytes
form a doubly linked list, and a priority queue holds the rank of every
neighbouring pair that can merge.  The lowest rank merges first, the leftmost of
equal ones; queue entries whose pair has changed meanwhile are skipped.
Decoding concatenates the vocabulary strings.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush
from sys import getsizeof

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from qsoline.llm.vocabularies import byte_characters, tokenizer_definition
from qsoline.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
CACHED_BYTES = 100 << 20  # of words and their ids; twice that is held at most
LONGEST_CACHED = 200  # characters; longer stretches without a space hardly come again

_ROUND_TRIP = StructType([StructField("ids", ArrayType(IntegerType())),
                          StructField("decoded", StringType())])

# Unicode white space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# How byte-level vocabularies split text: contractions, then letters, digits or
# symbols with at most one space before them, then white space.
_WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# No word reaches from a character into the white space behind it.
_STRETCHES = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


class ByteBpe:
    """A byte-level BPE vocabulary read from its JSON definition."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("not a plain byte-level BPE definition")
        characters = byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        vocabulary = spec["model"]["vocab"]
        self._first = [vocabulary[c] for c in characters]
        # merged pair -> rank and new id, in one number
        self._merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merges[vocabulary[left] << 32 | vocabulary[right]] = rank << 32 | vocabulary[left + right]
        self._added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._strings = {i: bytes(byte_of[c] for c in s) for s, i in vocabulary.items()}
        self._strings |= {i: s.encode() for s, i in self._added.items()}
        self._split = (re.compile("(" + "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
                                  + ")") if self._added else None)
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._held = 0

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        symbols = [self._first[b] for b in word]
        merges, n = self._merges, len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # what each pair would become, by the place of its left symbol; 0: nothing
        becomes = [merges.get(a << 32 | b, -1) for a, b in zip(symbols, symbols[1:])]
        becomes.append(-1)
        queue = [(m, i) for i, m in enumerate(becomes) if m >= 0]
        heapify(queue)
        while queue:
            merged, i = heappop(queue)
            if becomes[i] != merged:
                continue  # one of the two symbols has changed
            j = after[i]
            symbols[i], symbols[j] = merged & 0xFFFFFFFF, -1
            becomes[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                becomes[i] = m = merges.get(symbols[i] << 32 | symbols[k], -1)
                if m >= 0:
                    heappush(queue, (m, i))
            else:
                becomes[i] = -1
            h = before[i]
            if h >= 0:
                becomes[h] = m = merges.get(symbols[h] << 32 | symbols[i], -1)
                if m >= 0:
                    heappush(queue, (m, h))
        return [s for s in symbols if s >= 0]

    def _stretch(self, text: str) -> bytes:
        """Ids of white space and the characters up to the next, packed as 32-bit integers."""
        found = self._known.get(text) or self._older.get(text)
        if found is None:
            ids = [i for word in _WORDS.findall(text) for i in self.merge(word.encode("utf-8", "replace"))]
            found = np.array(ids, "<i4").tobytes()
        if len(text) <= LONGEST_CACHED and text not in self._known:
            self._held += getsizeof(text) + getsizeof(found) + 100  # and its place in the table
            if self._held > CACHED_BYTES:
                self._known, self._older, self._held = {}, self._known, 0
            self._known[text] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; strings of added tokens become those tokens."""
        parts = []
        for piece in self._split.split(text) if self._split else [text]:
            if piece in self._added:
                parts.append(np.array([self._added[piece]], "<i4").tobytes())
                continue
            known = self._known
            parts += [known.get(s) or self._stretch(s) for s in _STRETCHES.findall(piece)]
        return np.frombuffer(b"".join(parts), "<i4")

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; ids outside the vocabulary are left out."""
        strings = self._strings
        try:
            joined = b"".join([strings[i] for i in ids])
        except KeyError:
            joined = b"".join([strings.get(i, b"") for i in ids])
        return joined.decode("utf-8", "replace")


_loaded: dict[str, ByteBpe] = {}


def byte_bpe(definition: str) -> ByteBpe:
    """The vocabulary for a JSON definition, kept with its words while the worker lives."""
    if definition not in _loaded:
        _loaded[definition] = ByteBpe(definition)
    return _loaded[definition]


def _id_lists(bpe: ByteBpe, texts: pa.Array) -> pa.ListArray:
    found = [bpe.encode(t.as_py() or "") for t in texts]
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(
        np.concatenate(found) if found else [], pa.int32()))


def _texts(bpe: ByteBpe, ids: pa.ListArray) -> pa.Array:
    return pa.array([bpe.decode(a.values.to_numpy().tolist() if a.is_valid else []) for a in ids], pa.string())


def encode(text: Column, definition: Broadcast) -> Column:
    """Token ids of each text as an array of integers."""
    return F.arrow_udf(lambda t: _id_lists(byte_bpe(definition.value), t), ArrayType(IntegerType()))(text)


def decode(ids: Column, definition: Broadcast) -> Column:
    """The text of each array of token ids."""
    return F.arrow_udf(lambda i: _texts(byte_bpe(definition.value), i), StringType())(ids)


def round_trip(text: Column, definition: Broadcast) -> Column:
    """``struct(ids, decoded)``: the token ids of each text and the text they stand for."""

    def both(texts: pa.Array) -> pa.Array:
        bpe = byte_bpe(definition.value)
        ids = _id_lists(bpe, texts)
        return pa.StructArray.from_arrays([ids, _texts(bpe, ids)], names=["ids", "decoded"])

    return F.arrow_udf(both, _ROUND_TRIP)(text)


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Per row: ``doc_id, ids, decoded``, the text that the ids stand for."""
    sent = docs.sparkSession.sparkContext.broadcast(definition)  # a few MB, whatever the corpus
    return docs.select("doc_id", round_trip(F.col("text"), sent).alias("t")).select("doc_id", "t.*")


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    coded = encode_documents(read_table(spark, root, "documents"),
                             tokenizer_definition(tokenizers, TOKENIZER_FILE))
    joined = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
