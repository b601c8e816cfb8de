"""Exact token counts and ids for tokenizers that never merge across white space.

Most running words are whole tokens of the vocabulary. :func:`whole_tokens` proves
once which vocabulary strings the merge rules turn into exactly that one token;
counting such a word is a dictionary lookup, and only the other words go through
the merges, each distinct one once per task.
"""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Distinct words remembered by one Python worker (some 200 MB); beyond that it
# starts again from the whole-token table.
REMEMBERED_WORDS = 1_000_000


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """The tokenizer's JSON. Raises for one whose words depend on white space."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    if not json.loads(text)["model"].get("end_of_word_suffix"):
        raise ValueError("the tokenizer must mark word ends and drop white space")
    return text


def whole_tokens(definition: str) -> dict[str, int]:
    """Pre-token -> id for each vocabulary string that encodes alone as one token."""
    from tokenizers import Tokenizer

    spec = json.loads(definition)["model"]
    suffix, model = spec["end_of_word_suffix"], Tokenizer.from_str(definition).model
    out = {}
    for token, number in spec["vocab"].items():
        word = token.removesuffix(suffix)
        if word and word != token and [t.id for t in model.tokenize(word)] == [number]:
            out[word] = number
    return out


class _Letters(dict):
    """Code point of a letter -> the characters that stand for its bytes in words.

    The tokenizer itself says what a letter is; other characters map to a mark.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        parts = self.split("a" + chr(code))
        self[code] = parts[0][0][1:] if len(parts) == 1 else "\x00"
        return self[code]


class _Words(dict):
    """Piece of text between spaces -> its token ids, as little-endian bytes."""

    def __init__(self, tokenizer, whole: dict[str, int]):
        super().__init__()
        self.normalise = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize
        self.letters = _Letters(tokenizer)
        self.whole = {w: i.to_bytes(4, "little") for w, i in whole.items()}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        out = self._encode(piece.lower() if piece.isascii() else self.normalise(piece))
        self[piece] = out
        return out

    def _encode(self, piece: str) -> bytes:
        word = piece.translate(self.letters) if piece.isalpha() else "\x00"
        if "\x00" not in word:  # one word, the usual case
            return self._ids(word)
        if len(piece) > 1 and piece[-1] in ".,;:!?" and piece[-2].isalpha():
            return self[piece[:-1]] + self[piece[-1]]  # a mark after a letter starts a new word
        return b"".join([self._ids(word) for word, _ in self.split(piece)]) if piece else b""

    def _ids(self, word: str) -> bytes:
        one = self.whole.get(word)
        return one if one is not None else b"".join([t.id.to_bytes(4, "little") for t in self.merge(word)])


class TextEncoder:
    """Token ids of whole texts, equal to the tokenizer's own without added tokens."""

    def __init__(self, definition: str, whole: dict[str, int]):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        self.words = _Words(self.tokenizer, whole)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers; a null text has none."""
        if not text:
            return b""
        if any(s in text for s in self.special):  # special strings are cut out before words are
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return b"".join(i.to_bytes(4, "little") for i in ids)
        # No rule of the tokenizer looks across white space.
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


_encoders: dict[int, TextEncoder] = {}


def worker_encoder(shared) -> TextEncoder:
    """This worker's encoder for the broadcast ``(definition, whole tokens)``."""
    definition, whole = shared.value
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition, whole)
    return _encoders[key]


def share_tokenizer(spark: SparkSession, path: str):
    """Broadcast of the definition and its whole tokens: fixed by the vocabulary."""
    definition = read_definition(path)
    return spark.sparkContext.broadcast((definition, whole_tokens(definition)))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    Null and empty texts have 0 bytes and tokens. Rows are neither merged nor
    dropped, so repeated ids give repeated rows; other columns are ignored.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    @F.pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        encode = worker_encoder(shared).encode
        return pd.Series([len(encode(t)) // 4 for t in texts], dtype="int64")

    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), n_tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
