"""Encode texts with the vocabulary of a saved byte-pair tokenizer, and decode them.

The encoder takes the longest vocabulary entry at each position, found by one
Aho-Corasick pass, and steps back to a shorter one where two neighbours could
not stand side by side in the merged text. A pair can if merging its joined
symbols gives that pair back; the answers are kept in a table. Each position
is given up at most once, so the time is linear in the text, and the result is
the same as applying all merges in order.

Supported files: BPE models over byte-level symbols whose pre-tokenizer drops
white space. Null and empty texts give no tokens. Special tokens written out
in a text get their own ids.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import cache, lru_cache
from itertools import pairwise
from string import ascii_letters

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cardpricer.llm import arrow

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LAST = 0x10000  # added to the code point of a word's last symbol, which merges apart from the others
KNOWN_CHUNKS, KNOWN_WORDS = 350_000, 200_000  # kept by a worker between batches


class Codec:
    """Encoder and decoder of one tokenizer file, given as its text."""

    def __init__(self, spec: str):
        parsed, library = json.loads(spec), Tokenizer.from_str(spec)
        model = parsed["model"]
        if model["type"] != "BPE" or parsed.get("decoder") or [x for x, _ in library.pre_tokenizer.pre_tokenize_str("a  b")] != ["a", "b"]:
            raise ValueError("the tokenizer must be a BPE model without a decoder whose pre-tokenizer drops white space")
        self.suffix = model.get("end_of_word_suffix") or ""
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.keeps_letters = [x for x, _ in self.split(ascii_letters)] == [ascii_letters]
        self.ids = {self.symbols(token): k for token, k in model["vocab"].items()}
        merges = (x if isinstance(x, list) else x.split(" ") for x in model["merges"])
        self.ranks = {(self.symbols(a), self.symbols(b)): k for k, (a, b) in enumerate(merges)}
        self.most = max(map(len, self.ids))
        self.entries = ahocorasick.Automaton()
        for token in self.ids:
            self.entries.add_word(token, token)
        self.entries.make_automaton()
        self.compatible = lru_cache(250_000)(lambda *pair: self.merge("".join(pair)) == [x for x in pair if x])
        self.shorter = cache(lambda token: self.longest(token[:-1], 0))
        self.special = {x["content"]: x["id"] for x in parsed["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "(?!)")
        self.chunks = re.compile(f"[^{SPACE}]+").findall
        self.odd = re.compile("[\x1c-\x1f]").search  # str.split() would cut at these too
        self.known: dict[str, bytes] = {}
        self.word = lru_cache(KNOWN_WORDS)(self.encode_word)

        texts = {k: token for token, k in model["vocab"].items()} | {k: x for x, k in self.special.items()}
        pieces = [(texts.get(k, "") + " ").encode() for k in range(max(texts) + 1)]
        self.offsets = np.cumsum([0, *map(len, pieces)])
        self.pool = np.frombuffer(b"".join(pieces), np.uint8)

    def whole(self, chunk: str) -> bool:
        """Whether the pre-tokenizer surely leaves the chunk as it is."""
        return self.keeps_letters and chunk.isascii() and chunk.isalpha()

    def symbols(self, token: str) -> str:
        """One character for each symbol that merging starts from."""
        if self.suffix and token.endswith(self.suffix) and token != self.suffix:
            token = token.removesuffix(self.suffix)
            return token[:-1] + chr(ord(token[-1]) + LAST)
        return token

    def merge(self, symbols: str) -> list[str]:
        """Apply the merges by rank to a short run of symbols."""
        parts = list(symbols)
        rank_of, never = self.ranks.get, len(self.ranks)
        while len(parts) > 1:
            ranks = [rank_of(pair, never) for pair in pairwise(parts)]
            rank = min(ranks)
            if rank == never:
                break
            k = ranks.index(rank)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def longest(self, symbols: str, at: int) -> str:
        """The longest entry that starts at a position; empty at the end."""
        size = self.entries.longest_prefix(symbols[at : at + self.most])
        while size and symbols[at : at + size] not in self.ids:
            size -= 1
        return symbols[at : at + size]

    def encode_word(self, word: str) -> bytes:
        symbols = word[:-1] + chr(ord(word[-1]) + LAST) if self.suffix else word
        taken, at, dead = [""], 0, set()
        fits, shorter = self.compatible, self.shorter
        while True:
            last = taken[-1]
            for end, token in self.entries.iter_long(symbols, at):  # the longest entries, as far as they fit
                if not fits(last, token) or end + 1 in dead:
                    break
                taken.append(token)
                last, at = token, end + 1
            else:
                return array("i", [self.ids[x] for x in taken[1:]]).tobytes()
            token = shorter(token)
            while not (token and fits(taken[-1], token) and at + len(token) not in dead):
                if not token:
                    dead.add(at)
                    token = taken.pop()
                    at -= len(token)
                token = shorter(token)
            taken.append(token)
            at += len(token)

    def learn(self, chunks: set[str]) -> dict[str, bytes]:
        """Encode distinct chunks of text without white space."""
        plain = [x for x in chunks if not self.special_pattern.search(x)] if self.special else list(chunks)
        clean = self.normalize(" ".join(plain)).split(" ") if plain else []
        word, whole = self.word, self.whole
        found = [word(x) if whole(x) else None for x in clean]
        mixed = [k for k, x in enumerate(found) if x is None]
        ends = np.cumsum([len(clean[k]) + 1 for k in mixed])
        pieces = self.split(" ".join([clean[k] for k in mixed]))
        parts = [[] for _ in mixed]
        for (piece, _), k in zip(pieces, np.searchsorted(ends, [low for _, (low, _) in pieces], side="right").tolist(), strict=True):
            parts[k].append(word(piece))
        for k, part in zip(mixed, parts):
            found[k] = b"".join(part)
        learnt = dict(zip(plain, found, strict=True))
        for chunk in chunks.difference(plain):
            ids = []
            for part in filter(None, self.special_pattern.split(chunk)):
                ids += [array("i", [self.special[part]]).tobytes()] if part in self.special else [word(piece) for piece, _ in self.split(self.normalize(part))]
            learnt[chunk] = b"".join(ids)
        return learnt

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        chunks = [self.chunks(x) if self.odd(x) else x.split() for x in (x or "" for x in texts)]
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
        self.known.update(self.learn(set().union(*chunks).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, x)) for x in chunks]

    def decode(self, ids: np.ndarray) -> str:
        """The entries of ``ids`` joined by a space, read from one pool through their offsets."""
        if not len(ids):
            return ""
        lengths = self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(self.offsets[ids] - ends + lengths, lengths)
        return self.pool[places[:-1]].tobytes().decode()


def shipped(df: DataFrame, tokenizer_file: str) -> Callable[[], Codec]:
    """Broadcast the tokenizer file, whose size its vocabulary bounds; each Python worker builds its codec once."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = df.sparkSession.sparkContext.broadcast({"file": file.read()})

    def codec() -> Codec:
        held = shared.value
        if "codec" not in held:
            held["codec"] = Codec(held["file"])
        return held["codec"]

    return codec


def encode(df: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, the ids of each whole text without special start or end tokens."""
    codec = shipped(df, tokenizer_file)

    def compute(column: pa.Array) -> list[pa.Array]:
        ids = codec().encode(column.to_pylist())
        bounds = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
        return [pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(ids), np.int32))]

    return arrow.add_columns(df, text, [T.StructField("token_ids", T.ArrayType(T.IntegerType()))], compute)


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the vocabulary entries of ``token_ids`` joined by a space; null ids give an empty text."""
    codec = shipped(df, tokenizer_file)
    df = df.drop("decoded")
    schema = T.StructType([*df.schema.fields, T.StructField("decoded", T.StringType())])
    names = schema.names

    def run(batches):
        for batch in batches:
            table = codec()
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                ids = part.column(part.schema.get_field_index("token_ids"))
                texts = [table.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=names)

    return df.mapInArrow(run, schema)
