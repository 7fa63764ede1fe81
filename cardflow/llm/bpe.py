"""Byte-level BPE encoding and decoding with a pair occurrence index.

The distinct words of a batch are laid out as one chain of symbols. An index
maps every mergeable pair to all its positions. The pairs that occur are
merged in ascending rank, each at all its positions at once, and the lists of
the pairs that a merge creates are updated. That order is right because a
pair's rank is higher than those of the merges that made its parts. Texts are
looked up piece by piece, from blank to blank, as pieces recur far more often than not.
"""

from __future__ import annotations

import json
import os
from functools import reduce
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow._shipping import ship_by_value
from cardflow.llm.columns import read

ship_by_value(__name__)

#: How byte-level vocabularies split text into words before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A blank with white space or nothing behind it. Before any other blank a word ends, whatever stands around it.
LOOSE_BLANK = r" (?:[\s\x0B\x1C-\x1F\x{85}\p{Z}]|$)"
#: A worker forgets its encoded pieces or words when it holds so many; that costs time, never results.
CACHED_PIECES = 600_000
#: Characters that a worker encodes together.
TOGETHER = 1 << 22


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself where printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def joined(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices of data with the numbers `which`, one after another, and where each ends."""
    starts, sizes = starts[which], sizes[which]
    ends = np.cumsum(sizes)
    return data[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], ends


def laid_out(slices: list[bytes], kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """data, starts and sizes of slices, for `joined`."""
    sizes = np.fromiter(map(len, slices), np.int64, len(slices)) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(slices), kind), np.cumsum(sizes) - sizes, sizes


class Codec:
    """A vocabulary read from a tokenizer file's text, with caches of encoded pieces and words."""

    def __init__(self, file: str):
        spec = json.loads(file)
        letters = byte_letters()
        if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("the tokenizer file is not a plain byte-level BPE")
        vocab = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if token not in added}
        bytes_of |= {i: token.encode() for token, i in added.items()}
        self.end = max(bytes_of) + 1  # stands between words
        self.tokens = laid_out([bytes_of.get(i, b"") for i in range(self.end)], "u1")
        self.byte_id = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_id[byte] = vocab[letter]
        self.merges: list[tuple[int, int, int]] = []
        made: dict[int, int] = {}
        for r, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            x, y, new = vocab[a], vocab[b], vocab[a + b]
            if max(made.get(x, -1), made.get(y, -1)) >= r:
                raise ValueError(f"merge {r} uses a token that only a later merge makes")
            made.setdefault(new, r)
            self.merges.append((x, y, new))
        pairs = np.array([self.pair(x, y) for x, y, _ in self.merges] or [-1], np.int64)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.added = {token: np.array([i], "<u4").tobytes() for token, i in added.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.split = regex.compile(SPLIT)
        self.pieces: dict[str, bytes] = {}
        self.merged: dict[str, bytes] = {}

    def pair(self, a, b):
        return a * (self.end + 1) + b

    def index(self, places: dict[int, list[np.ndarray]], active: list[int], at: np.ndarray, pairs: np.ndarray) -> None:
        """Enter the mergeable ones among the pairs at the positions `at`."""
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        known = self.pairs[found] == pairs
        rank, at = self.ranks[found[known]], at[known]
        order = np.argsort(rank, kind="stable")
        rank, at = rank[order], at[order]
        cuts = np.flatnonzero(np.concatenate((rank[:1] >= 0, rank[1:] != rank[:-1])))
        for r, low, high in zip(rank[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(at)]):
            if r in places:
                places[r].append(at[low:high])
            else:
                places[r] = [at[low:high]]
                heappush(active, r)

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words, packed as little-endian 32-bit numbers."""
        spelled = [w.encode() for w in words]
        sizes = np.fromiter(map(len, spelled), np.int64, len(spelled)) + 1
        ends = np.cumsum(sizes)  # each word has an end symbol behind it, and the first one before it
        ids = np.full(ends[-1] + 1, self.end)
        letter = np.ones(len(ids), bool)
        letter[0] = letter[ends] = False
        ids[letter] = self.byte_id[np.frombuffer(b"".join(spelled), np.uint8)]
        left, right = np.arange(-1, len(ids) - 1), np.arange(1, len(ids) + 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []
        self.index(places, active, np.arange(len(ids) - 1), self.pair(ids[:-1], ids[1:]))
        while active:
            r = heappop(active)
            a, b, new = self.merges[r]
            i = np.concatenate(places.pop(r))
            i = i[(ids[i] == a) & (ids[right[i]] == b)]  # an earlier merge may have taken one of the two
            i.sort()
            i = i[np.concatenate((i[:1] >= 0, i[1:] != i[:-1]))]
            if a == b:  # of three in a row, the first two merge
                taken, free = [], -1
                for at in i.tolist():
                    if at != free:
                        taken.append(at)
                        free = right[at]
                    else:
                        free = -1
                i = np.array(taken, np.int64)
            j = right[i]
            ids[i], ids[j] = new, -1
            k = right[j]
            right[i], left[k] = k, i
            h = left[i]
            self.index(places, active, np.concatenate((h, i)), np.concatenate((self.pair(ids[h], new), self.pair(new, ids[k]))))
        stays = ids >= 0
        ends = (np.cumsum(stays) - 1)[np.concatenate(([0], ends))] * 4
        packed = ids[stays].astype("<u4").tobytes()
        return [packed[low + 4: high] for low, high in zip(ends.tolist(), ends[1:].tolist())]

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces, which hold whole words, and keep their ids."""
        words = [self.split.findall(piece) for piece in pieces]
        if fresh := list(set(chain.from_iterable(words)).difference(self.merged)):
            self.merged.update(zip(fresh, self.merge(fresh)))
        ids_of = self.merged.__getitem__
        self.pieces.update(zip(pieces, [ids_of(row[0]) if len(row) == 1 else b"".join(map(ids_of, row)) for row in words]))

    def words(self, text: str) -> list[str]:
        """The words of a text, in which special tokens stand apart."""
        parts = self.specials.split(text) if self.specials else [text]
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self.split.findall(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of every text. Special tokens' strings become their ids."""
        if not self.pieces or len(self.pieces) > CACHED_PIECES:
            self.pieces = dict(self.added)
        if len(self.merged) > CACHED_PIECES:
            self.merged.clear()
        column = pa.array(texts, pa.large_string())
        apart = reduce(pc.or_, [pc.match_substring(column, token) for token in self.added], pc.match_substring_regex(column, LOOSE_BLANK))
        word_by_word = {i: self.words(texts[i]) for i in np.flatnonzero(apart.to_numpy(zero_copy_only=False)).tolist()}
        split = pc.split_pattern(pc.if_else(apart, "", column), " ")
        pieces = split.flatten().dictionary_encode()
        which, first = pieces.indices.to_numpy().astype(np.int64), split.offsets.to_numpy()
        opening = ["" if i in word_by_word else text.split(" ", 1)[0] for i, text in enumerate(texts)]
        known = [*(" " + piece for piece in pieces.dictionary.to_numpy(zero_copy_only=False)), *opening]
        which[first[:-1]] = np.arange(len(known) - len(opening), len(known))  # no blank stands before a text's first piece
        if fresh := list(set(chain(known, *word_by_word.values())).difference(self.pieces)):
            self.learn(fresh)
        ids_of = self.pieces.__getitem__
        ids, ends = joined(*laid_out(list(map(ids_of, known)), "<u4"), which)
        ends = np.concatenate(([0], ends))[first].tolist()
        return [b"".join(map(ids_of, word_by_word[i])) if i in word_by_word else ids[low:high].tobytes() for i, (low, high) in enumerate(zip(ends, ends[1:]))]

    def decode(self, packed: list[bytes]) -> list[str]:
        ids, starts, sizes = laid_out(packed, "<u4")
        letters, ends = joined(*self.tokens, ids)
        ends = np.concatenate(([0], ends))[np.concatenate((starts, [len(ids)]))].tolist()
        return [letters[low:high].tobytes().decode("utf-8", "replace") for low, high in zip(ends, ends[1:])]


def codec_for(spark: SparkSession, file: str):
    """A column function for the tokenizer file at that path, which only the driver reads.

    It turns text into a struct of its ids, packed as little-endian unsigned
    32-bit numbers, and the text that those decode to. Null counts as empty.
    Workers get the file's text, of a few megabytes whatever the data, by broadcast.
    """
    with open(file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast({"file": f.read()})

    def chunks(texts: pd.Series):
        rows, held = [], 0
        for text in texts:
            rows.append(text or "")
            held += len(rows[-1])
            if held >= TOGETHER:
                yield rows
                rows, held = [], 0
        if rows:
            yield rows

    @F.pandas_udf("ids binary, decoded string")
    def coded(texts: pd.Series) -> pd.DataFrame:
        state = shared.value  # one dictionary for each worker process
        codec = state["codec"] if "codec" in state else state.setdefault("codec", Codec(state["file"]))
        ids, decoded = [], []
        for rows in chunks(texts):
            ids += (packed := codec.encode(rows))
            decoded += codec.decode(packed)
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(decoded, dtype=object)})

    return coded


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def digests(ids: Column, decoded: Column) -> list[Column]:
    return [F.floor(F.octet_length(ids) / 4).alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2(decoded, 256).alias("decoded_sha256")]


def encoded_documents(docs: DataFrame, file: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) for every row of docs (doc_id, text); repeated rows stay, no rows give none."""
    coded = codec_for(docs.sparkSession, file or default_tokenizer())
    return docs.select("doc_id", coded("text").alias("coded")).select("doc_id", "coded.*")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to."""
    coded = encoded_documents(read(spark, tables))
    return coded.select("doc_id", *digests(F.col("ids"), F.col("decoded")))
