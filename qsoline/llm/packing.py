"""Fixed-length training sequences without padding, by power-of-two decomposition.

A document's tokens, with an end token, are cut into pieces whose lengths are
powers of two: as many of the longest as fit, then the binary digits of the rest.
Every piece is a sequence of its own, so no sequence holds two documents and
none needs padding; a training step takes its batch from the sequences of one
length.

A null or empty text is packed as its end token alone.  Rows that repeat a
``doc_id`` are packed separately.
"""

from __future__ import annotations

import json
import re
from array import array
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from qsoline.llm.vocabularies import byte_characters, tokenizer_definition
from qsoline.sources.tables import read_table

MAX_LENGTH = 2048
END_TOKEN = 1
TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 120_000

_PIECES = ArrayType(StructType([StructField("start", LongType()), StructField("length", LongType()),
                                StructField("doc_tokens", LongType()),
                                StructField("tokens", BinaryType())]))
# White space to Python but ordinary characters to the tokenizer.
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Parts of an ASCII word that the tokenizer never joins: letters, single digits, other characters.
_WORD_PARTS = re.compile("[A-Za-z]+|[0-9]|[^A-Za-z0-9]+")
# Starts of contractions ('s) and special tokens (<|...|>), which have rules of their own.
_OWN_RULES = re.compile("['<]")


def letter_encoder(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """A faster encoder with the same ids for words of lower-case letters.

    It joins whichever neighbours form the token of lowest id.  That is what the
    merges do when ids follow their order and every token is built by its own
    merges, as in any vocabulary that was trained.  Byte 0 stands for the word end.
    """
    model = json.loads(tokenizer.to_str())["model"]
    ids, end = model["vocab"], model["end_of_word_suffix"]
    merged = [ids["".join(pair)] for pair in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary is not in the order of its merges")
    bytes_of = {c: bytes([b]) for b, c in enumerate(byte_characters())}
    ranks = {b"".join(map(bytes_of.get, token.removesuffix(end))) + b"\0" * token.endswith(end): i
             for token, i in ids.items() if set(token.removesuffix(end)) <= bytes_of.keys()}
    return tiktoken.Encoding("letters", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})


class WordTokens(dict):
    """Token ids of words between white space, as packed 32-bit integers.

    For tokenizers that drop white space and never join what it separates.  The
    words met last stay, at most two times ``CACHED_WORDS``.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._letters = letter_encoder(tokenizer)
        self._older: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_parts(self, word: str) -> bytes:
        if word.isascii() and not _OWN_RULES.search(word):
            parts = _WORD_PARTS.findall(word)
            if len(parts) > 1:
                return b"".join(map(self.__getitem__, parts))
        return self._encode(word)

    def __missing__(self, word: str) -> bytes:
        found = self._older.get(word)
        if found is None:
            if word[-1] in ".," and word[:-1].isalpha():
                found = self[word[:-1]] + self[word[-1]]
            elif not word.isalpha():
                found = self._encode_parts(word)
            elif word.islower() and is_normalized("NFC", word):
                found = array("I", self._letters.encode_ordinary(word + "\0")).tobytes()
            elif word.isascii():
                found = self[word.lower()]
            else:
                found = self._encode(word)
        self[word] = found
        return found

    def text_tokens(self, text: str) -> bytes:
        """Token ids of a whole text."""
        if _SEPARATORS.search(text):
            return self._encode(text)
        tokens = b"".join(map(self.__getitem__, text.split()))
        if len(self) > CACHED_WORDS:
            self._older = dict(self)
            self.clear()
        return tokens


_loaded: dict[str, WordTokens] = {}


def word_tokens(definition: str) -> WordTokens:
    """The tokenizer for a JSON definition, kept with its words while the worker lives."""
    if definition not in _loaded:
        tokenizer = Tokenizer.from_str(definition)
        tokens = tokenizer.encode("A b\n1c2", add_special_tokens=False).tokens
        if tokens != ["a</w>", "b</w>", "1</w>", "c</w>", "2</w>"]:
            raise ValueError("packing needs a lower-casing tokenizer that drops white space "
                             "and splits words at digits")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _loaded[definition] = WordTokens(tokenizer)
    return _loaded[definition]


def binary_lengths(total: int, longest: int = MAX_LENGTH) -> list[int]:
    """Powers of two that add up to ``total``, longest first."""
    rest = total % longest
    return [longest] * (total // longest) + [
        1 << b for b in reversed(range(longest.bit_length())) if rest >> b & 1]


def pieces(text: Column, definition: Broadcast, longest: int = MAX_LENGTH,
           end_token: int = END_TOKEN) -> Column:
    """Array of ``(start, length, doc_tokens, tokens)``; tokens are little-endian 32-bit integers."""
    if longest < 1 or longest & longest - 1:
        raise ValueError("the longest sequence must be a power of two")
    end = np.array([end_token], "<u4").tobytes()

    @F.arrow_udf(_PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        words = word_tokens(definition.value)
        starts, lengths, totals, tokens, ends = [], [], [], [], [0]
        for text in texts:
            ids = words.text_tokens(text.as_py() or "") + end
            at = 0
            for n in binary_lengths(len(ids) // 4, longest):
                starts.append(at)
                lengths.append(n)
                totals.append(len(ids) // 4)
                tokens.append(ids[4 * at:4 * (at + n)])
                at += n
            ends.append(len(starts))
        found = pa.StructArray.from_arrays(
            [pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()),
             pa.array(tokens, pa.binary())], names=["start", "length", "doc_tokens", "tokens"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)

    return cut(text)


def pack_documents(docs: DataFrame, definition: str, longest: int = MAX_LENGTH,
                   end_token: int = END_TOKEN) -> DataFrame:
    """One row per sequence: ``doc_id, start, length, doc_tokens, sequence_id, offset, tokens``.

    ``start`` counts the document's tokens before the piece; ``offset``, the
    place in the sequence, is always 0.  Write the rows partitioned by ``length``
    to get one folder per sequence length.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)  # a few MB, whatever the corpus
    return (docs.select("doc_id", F.inline(pieces(F.col("text"), sent, longest, end_token)))
            .select("doc_id", "start", "length", "doc_tokens",
                    F.monotonically_increasing_id().alias("sequence_id"),
                    F.lit(0).cast("bigint").alias("offset"), "tokens"))


def document_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with the CRC-32 of its tokens."""
    packed = pack_documents(read_table(spark, root, "documents"),
                            tokenizer_definition(tokenizers, TOKENIZER_FILE))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
