"""Tokenizers on executors: the vocabulary file travels as a broadcast of its bytes."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Words whose ids a worker remembers; the memory of a worker stays bounded by it.
REMEMBERED_WORDS = 300_000

_LETTER, _SIGN = 1, 4
#: Latin-1 character to its kind; 0 for white space, digits and apostrophes.
_KINDS = np.array([_LETTER if c.isalpha() else 0 if c.isspace() or c.isnumeric() or c == "'" else _SIGN for c in map(chr, range(256))], dtype=np.uint8)


def vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary file on the driver and broadcast its bytes."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def piece_processor(model: bytes):
    """The sentencepiece processor of a model file."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


class WordEncoder(dict):
    """Token ids of texts for a vocabulary of the ``tokenizers`` library.

    A vocabulary that lower-cases, drops white space and splits texts by a pattern
    has no token over two words.  So ids are looked up word by word in this
    dictionary, which fills itself; words that the current generation lacks come
    from the one before, or are encoded.  Texts of plain Latin-1 are lower-cased first
    and their words parted from punctuation, so that a word needs one entry only.
    Other vocabularies encode whole texts.
    Ids are bytes of little-endian unsigned 32-bit numbers.
    """

    def __init__(self, definition: bytes) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.older: dict[str, bytes] = {}
        self.pattern = _word_pattern(json.loads(definition))
        if self.pattern:
            # Models know each byte of a character beyond ASCII by a character of its own.
            beyond = [chr(code) for code in range(0x80, 0x100) if chr(code).isprintable()]
            self.spelt = str.maketrans({c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in beyond})

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.pop(word, None)
        if ids is None:
            ids = self._encode_word(word)
        self[word] = ids
        return ids

    def _encode_word(self, word: str) -> bytes:
        if not (word.isascii() and word.isalpha() and word.islower()):
            if not _is_plain(word):
                return self._encode(word)
            if not (word.isalpha() and word.islower()):
                parts = self.pattern.findall(word.lower())
                if parts != [word]:
                    return b"".join([self[part] for part in parts])
            word = word.translate(self.spelt)
        return array("I", [token.id for token in self.model.tokenize(word)]).tobytes()

    def encode(self, text: str) -> bytes:
        if self.pattern is None:
            return self._encode(text)
        if len(self) > REMEMBERED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        text = text.replace("\n", " ")
        return b"".join(map(self.__getitem__, (_part_words(text.lower()) if _is_plain(text) else text).split(" ")))


def _is_plain(text: str) -> bool:
    """Whether a text is printable Latin-1, which needs no Unicode normalisation and lower-cases letter by letter."""
    if "<|" in text or not text.isprintable():
        return False
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _part_words(text: str) -> str:
    """Put a space between letters and signs that touch.  Apostrophes stay, as some belong to the letters after them."""
    data = np.frombuffer(text.encode("latin-1"), dtype=np.uint8)
    kind = _KINDS[data]
    touching = np.flatnonzero(kind[1:] + kind[:-1] == _LETTER + _SIGN) + 1
    return np.insert(data, touching, ord(" ")).tobytes().decode("latin-1")


def _word_pattern(definition: dict):
    """The pattern that splits words, if the vocabulary works word by word; else None."""
    normal = (definition.get("normalizer") or {}).get("normalizers", [])
    split = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    added = [token["content"] for token in definition.get("added_tokens", [])]
    if (
        [step["type"] for step in normal] == ["NFC", "Replace", "Lowercase"]
        and [step.get("type") for step in split] == ["Split", "ByteLevel"]
        and (split[0]["behavior"], split[0]["invert"]) == ("Removed", True)
        and all(token.startswith("<|") and " " not in token for token in added)
    ):
        return regex.compile(split[0]["pattern"]["Regex"])
    return None


@lru_cache(maxsize=2)
def word_encoder(definition: bytes) -> WordEncoder:
    return WordEncoder(definition)
