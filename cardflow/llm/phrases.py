"""Collocations: phrases whose words stand together far more often than apart, mined length by length.

The relation of a length holds the occurrences of its phrases, sorted by text,
piece and position: one array for each block of texts, with a phrase's number
where it begins and -1 where a piece ends or nothing frequent begins. Phrases are
numbered in their block, so counting moves each phrase of a block once, not once
for each occurrence. Every length is written and counted; the frequent phrases go
back to the blocks that hold them, all other occurrences are dropped, and
neighbours that are left merge into the next length. Most pairs of neighbours are
rare, so a block deals its pairs into parts by hash and sends each part packed, as
one row; a part is counted by itself and answers each block with one row. No block
and no part grows with the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow._shipping import ship_by_value
from cardflow.llm.columns import read
from cardflow.workspace import Workspace

ship_by_value(__name__)

#: Words of a block, after which the next text starts a new one.
BLOCK = 4_000_000
#: Parts that pairs are dealt into, for each block of the corpus: a part has a quarter of a block's words in pairs at most.
PARTS = 4
#: Characters between pieces, all turned into the first of them, which no word can hold.
BREAKS = b".,;:!?\n\x0b\x0c\r"
ONE_BREAK = bytes.maketrans(BREAKS, BREAKS[:1] * len(BREAKS))
#: A phrase's number in its block takes so many bits of a place, and the number of a block in its partition so many above them.
NUMBER_BITS, BLOCK_BITS = 30, 10
WORDS = "block long, places binary, place long, lang string, word binary, n long"
PAIRS = "block long, places binary, part int, place long, pairs binary"
COUNTED = "first long, rest long, a long, id long, home long, known binary"
PAIR_ROWS = pa.schema([("block", pa.int64()), ("places", pa.list_(pa.int32())), ("place", pa.int64()), ("first", pa.int64()), ("rest", pa.int64()), ("n", pa.int64())])


@dataclass(frozen=True)
class PhrasePolicy:
    """least: occurrences of a phrase; longest: its words; absorbed: percent of them inside a longer phrase that drop it; top: phrases a language."""

    least: int = 30
    longest: int = 4
    absorbed: int = 80
    top: int = 2000


def _rows(schema: pa.Schema, size: int, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)


def pack(numbers: np.ndarray) -> bytes:
    """The numbers compressed, with their lowest bytes first, then the next ones: small numbers take little room."""
    raw = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "big") + pa.compress(raw, "zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    raw = pa.decompress(packed[8:], int.from_bytes(packed[:8], "big"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (lang, text): the relation of single words, and each block's words with their counts."""
    schema = pa.schema([("block", pa.int64()), ("places", pa.binary()), ("place", pa.int64()), ("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())])
    blocks = count(TaskContext.get().partitionId() << BLOCK_BITS)

    def start():
        fresh = count().__next__
        return defaultdict(lambda: defaultdict(fresh, {BREAKS[:1]: -1})), [], 0

    def written(numbers, texts):
        places, block = np.concatenate(texts), next(blocks)
        yield _rows(schema, 1, block=[block], places=[pack(places)])
        counts = np.bincount(places[places >= 0])
        for lang, known in numbers.items():
            known.pop(BREAKS[:1])
            at = np.fromiter(known.values(), np.int64, len(known))
            yield _rows(schema, len(at), place=(block << NUMBER_BITS) + at, lang=[lang] * len(at), word=list(known), n=counts[at])

    numbers, texts, held = start()
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            said = text.lower().translate(ONE_BREAK).replace(BREAKS[:1], b" " + BREAKS[:1] + b" ").split()
            said.append(BREAKS[:1])
            texts.append(np.fromiter(map(numbers[lang].__getitem__, said), np.int32, len(said)))
            held += len(said)
            if held >= BLOCK:
                yield from written(numbers, texts)
                numbers, texts, held = start()
    if texts:
        yield from written(numbers, texts)


def merge_neighbours(last: bool, parts: int = 16, gather: Callable[[Iterator[pa.RecordBatch]], pa.Table] = partial(pa.Table.from_batches, schema=PAIR_ROWS)):
    """A function of a block's relation and its frequent phrases (place, id) that gives the relation of the next length and its phrases.

    The phrases come part by part, the same ones in the same part whatever the
    block, and the relation after them; gather makes a table of these batches and
    can take each before the next is made.
    """

    def batches(relation: pa.Table, frequent: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(relation) or not len(frequent):
            return
        block, lists = relation.column("block")[0].as_py(), relation.column("places").combine_chunks()
        frequent = frequent.sort_by("id")  # rows that are alike and stand together take little room on their way
        places, ids = lists.flatten().to_numpy(), frequent.column("id").to_numpy()
        numbers = frequent.column("place").to_numpy() & (1 << NUMBER_BITS) - 1
        kept = np.full(max(places.max(), numbers.max()) + 2, -1, np.int32)  # its last place answers for -1
        kept[numbers] = np.arange(len(numbers), dtype=np.int32)
        places = kept[places]
        merged, found = np.full(len(places), -1, np.int32), 0
        paired = np.flatnonzero((places[:-1] >= 0) & (places[1:] >= 0)).astype(np.int32)
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
        part = (mixed[places[paired]] * np.uint32(0x85EBCA6B) ^ mixed[places[paired + 1]]) * np.uint32(0xC2B2AE35) >> np.uint32(8)
        part %= np.uint32(parts)
        ends = np.cumsum(np.bincount(part, minlength=parts))
        paired = paired[np.argsort(part)]
        for start, end in zip([0, *ends[:-1]], ends):
            at = paired[start:end]
            pairs, number, n = np.unique(places[at].astype(np.int64) * len(ids) + places[at + 1], return_inverse=True, return_counts=True)
            merged[at] = found + number
            yield _rows(PAIR_ROWS, len(pairs), place=(block << NUMBER_BITS) + found + np.arange(len(pairs)), first=ids[pairs // len(ids)], rest=ids[pairs % len(ids)], n=n)
            found += len(pairs)
        if not last:
            offsets = lists.offsets.to_numpy()
            yield _rows(PAIR_ROWS, len(lists), block=np.full(len(lists), block), places=pa.ListArray.from_arrays(pa.array(offsets - offsets[0]), pa.array(merged)))

    return lambda relation, frequent: gather(batches(relation, frequent))


def pack_parts(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """One row for each part that has phrases, with the place of the first of them, and one for the relation."""
    rows = []
    for part, batch in enumerate(batches):
        if batch.column("block").null_count < len(batch):
            rows.append({"block": batch.column("block")[0].as_py(), "places": pack(batch.column("places").flatten().to_numpy())})
        elif len(batch):
            first, rest, n = (batch.column(c).to_numpy() for c in ("first", "rest", "n"))
            rows.append({"part": part, "place": batch.column("place")[0].as_py(), "pairs": pack(np.concatenate((np.diff(first, prepend=0), rest, n)))})
    return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), ("places", pa.binary()), ("part", pa.int32()), ("place", pa.int64()), ("pairs", pa.binary())]))


def merge_packed(last: bool, parts: int):
    """merge_neighbours for a packed relation, with packed results; pairs are known from the answers of count_part, words from rows (place, id)."""
    merge = merge_neighbours(last, parts, pack_parts)

    def merged(relation: pa.Table, frequent: pa.Table) -> pa.Table:
        places = [unpack(x.as_py(), np.int32) for x in relation.column("places")]
        if "known" in frequent.column_names and len(frequent):
            known = np.concatenate([np.cumsum(unpack(x.as_py(), np.int64).reshape(2, -1), axis=1) for x in frequent.column("known")], axis=1)
            frequent = pa.table({"place": known[0], "id": known[1]})
        return merge(pa.table({"block": relation.column("block"), "places": pa.array(places, pa.list_(pa.int32()))}), frequent)

    return merged


def count_part(least: int):
    """A function of all blocks' pairs in a part that gives the frequent ones, and for each block that holds some their places and ids, packed.

    The id of a phrase is its place in the first block that holds it.
    """
    schema = pa.schema([(c, pa.int64()) for c in ("first", "rest", "a", "id", "home")] + [("known", pa.binary())])

    def counted(part: pa.Table) -> pa.Table:
        packs = [unpack(x.as_py(), np.int64).reshape(3, -1) for x in part.column("pairs")]
        places = [start + np.arange(x.shape[1]) for start, x in zip(part.column("place").to_pylist(), packs)]
        first, rest, n = np.concatenate([np.cumsum(x[0]) for x in packs]), *(np.concatenate([x[i] for x in packs]) for i in (1, 2))
        order = np.lexsort((rest, first))
        first, rest = first[order], rest[order]
        starts = np.flatnonzero(np.concatenate(([True], (first[1:] != first[:-1]) | (rest[1:] != rest[:-1]))))
        a, name = np.add.reduceat(n[order], starts), np.minimum.reduceat(np.concatenate(places)[order], starts)
        often = a >= least
        ids = np.empty(len(order), np.int64)
        ids[order] = np.repeat(np.where(often, name, -1), np.diff(starts, append=len(order)))
        homes, known = [], []
        for place, here in zip(places, np.split(ids, np.cumsum([len(x) for x in places])[:-1])):
            if (here >= 0).any():
                homes.append(place[0] >> NUMBER_BITS)
                known.append(pack(np.diff(np.stack((place, here))[:, here >= 0], prepend=0)))
        found = starts[often]
        return pa.Table.from_batches([_rows(schema, len(found), first=first[found], rest=rest[found], a=a[often], id=name[often]), _rows(schema, len(homes), home=homes, known=known)])

    return counted


def frequent_phrases(docs: DataFrame, policy: PhrasePolicy = PhrasePolicy()) -> tuple[list[DataFrame], DataFrame]:
    """The frequent phrases of every length from 1 on, and (lang, n), the words of each language.

    A phrase has its id, lang, text, count a, last word, and the counts of its
    beginnings and endings (of 1, 2, .. words); from 2 words on also `first` and
    `rest`, the ids of the phrases without its last and its first word.
    """
    work = Workspace(docs.sparkSession, label="phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    level = work.write_parquet(texts.mapInArrow(number_words, WORDS), "relation-1")
    totals = level.filter("place is not null").groupBy("lang").agg(F.sum("n").alias("n"))
    parts = PARTS * max(4, level.filter("block is not null").count())
    lengths: list[DataFrame] = []
    for length in range(1, policy.longest + 1):
        if lengths:
            parted = level.filter("part is not null").select("part", "place", "pairs")
            kept = work.write_parquet(parted.groupBy("part").applyInArrow(count_part(policy.least), COUNTED), f"frequent-{length}")
            found, here = kept.filter("id is not null").drop("home", "known"), kept.filter("home is not null").select("home", "known")
        else:
            same = Window.partitionBy("lang", "word")  # a row for each block that holds the word, the first of which names it
            kept = work.write_parquet(level.filter("place is not null").select("place", "lang", "word", F.sum("n").over(same).alias("a"), F.min("place").over(same).alias("id"))
                                      .filter(F.col("a") >= policy.least), f"frequent-{length}")
            found, here = kept.filter("place = id").drop("place"), kept.select(F.shiftright("place", NUMBER_BITS).alias("home"), "place", "id")
        if lengths:
            first = lengths[-1].select(F.col("id").alias("first"), "lang", "phrase", "beginnings")
            rest = lengths[-1].select(F.col("id").alias("rest"), "last", "endings")
            found = found.join(first, "first").join(rest, "rest").withColumn("phrase", F.concat_ws(" ", "phrase", "last"))
        else:
            word = F.col("word").cast("string")
            found = found.select("id", "lang", "a", word.alias("phrase"), word.alias("last"), *[F.array().cast("array<long>").alias(c) for c in ("beginnings", "endings")])
        lengths.append(work.write_parquet(found.withColumns({c: F.concat(c, F.array("a")) for c in ("beginnings", "endings")}), f"phrases-{length}"))
        if length < policy.longest:
            relation = level.filter("places is not null").select("block", "places")
            merged = relation.groupBy("block").cogroup(here.groupBy("home")).applyInArrow(merge_packed(length + 1 == policy.longest, parts), PAIRS)
            level = work.write_parquet(merged, f"relation-{length + 1}")
    return lengths, totals


def weakest_cut() -> Column:
    """The cut of a phrase with the lowest score, as (score, cut, l, r); exact beyond 64 bits."""
    wide = lambda c: c.cast("decimal(20,0)")

    def at(cut: Column) -> Column:
        l, r = F.element_at("beginnings", cut), F.element_at("endings", F.size("endings") - cut)
        return F.struct(F.call_function("div", F.lit(2_000_000) * wide(F.col("a")), wide(l) + wide(r)).alias("score"), cut.alias("cut"), l.alias("l"), r.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("endings") - 1), at))


def mine_phrases(docs: DataFrame, policy: PhrasePolicy = PhrasePolicy()) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases whose parts stand together most.

    a counts a phrase, l and r the two parts of its weakest cut, n the language's
    words. Only A-Z are lower-cased. docs needs lang and text; a null lang is
    `und`, a null text is empty, repeated rows count each time, and no rows give none.
    """
    lengths, words = frequent_phrases(docs, policy)
    phrases = []
    for here, longer in zip(lengths[1:], [*lengths[2:], None]):
        here = here.select("id", "lang", "phrase", "a", weakest_cut().alias("cut"))
        if longer is not None:  # one more word is enough: a phrase of two more words has one in between that is as frequent
            around = longer.select(F.explode(F.array("first", "rest")).alias("id"), F.col("a").alias("held")).groupBy("id").agg(F.max("held").alias("held"))
            here = here.join(around, "id", "left").filter(F.coalesce(100 * F.col("held") < policy.absorbed * F.col("a"), F.lit(True)))
        phrases.append(here.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = reduce(DataFrame.union, phrases).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= policy.top)
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The documents' collocations, the strongest 2,000 of each language."""
    return mine_phrases(read(spark, tables))
