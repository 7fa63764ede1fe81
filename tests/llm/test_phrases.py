"""Collocations against brute force over small made-up texts with nulls, repeats and odd characters."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cardflow.llm import phrases

DOCS = "doc_id long, text string, lang string, n long, phrase string, block string"


def plain(rows: list[tuple[str | None, str | None]], policy: phrases.PhrasePolicy) -> list[tuple]:
    """The collocations of rows (lang, text), by counting every phrase."""
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            said = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(said)
            found[lang].update(tuple(said[i: i + k]) for k in range(1, policy.longest + 1) for i in range(len(said) - k + 1))
    out = []
    for lang, f in found.items():
        likely = {p: a for p, a in f.items() if len(p) > 1 and a >= policy.least}
        absorbed = {p[i:j] for p, a in likely.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and 100 * a >= policy.absorbed * f[p[i:j]]}
        ranked = []
        for p, a in likely.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in absorbed:
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, words[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:policy.top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [phrases.BLOCK, 50])
def test_collocations_equal_a_count_of_every_phrase(spark, monkeypatch, block):
    rng = np.random.default_rng(3)
    said = np.array(["New", "York", "new", "york", "a", "b", "ÉTÉ", "été", "c", "\U0001f600", "d\x1c", "e\xa0f"])
    joined = np.array([" ", " ", " ", " ", "\t ", ". ", ",", "\n", "\x0b", "?!"])
    odd = [None, "", " \n.\t", "...", "a b c " * 400, "NEW York.\r\nnew york", "one"]
    texts = odd + ["".join(x for pair in zip(rng.choice(said, 40), rng.choice(joined, 40)) for x in pair) for _ in range(60)]
    rows = [([None, "en", "und", "", "de"][i % 5], t) for i, t in enumerate(texts + texts[4:9])]
    docs = spark.createDataFrame([(i, t, lang, None, "x", "y") for i, (lang, t) in enumerate(rows)], DOCS)
    monkeypatch.setattr(phrases, "BLOCK", block)  # also with texts dealt over many blocks
    policy = phrases.PhrasePolicy(least=4, top=25)
    assert sorted(map(tuple, phrases.mine_phrases(docs, policy).collect())) == plain(rows, policy)


def test_no_texts_and_no_frequent_phrases_give_no_rows(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], DOCS)).isEmpty()
    assert phrases.mine_phrases(spark.createDataFrame([(1, "a b", None, None, None, None)], DOCS)).isEmpty()


def test_scores_are_exact_beyond_64_bits(spark):
    huge = 3_000_000_000_000_000
    row = spark.createDataFrame([(huge, [huge + 1, huge], [huge + 2, huge])], "a long, beginnings array<long>, endings array<long>")
    assert row.select(phrases.weakest_cut().alias("c")).select("c.*").first()[:] == (2_000_000 * huge // (2 * huge + 3), 1, huge + 1, huge + 2)


def test_pairs_of_a_block_are_handed_on_in_parts():
    said = np.random.default_rng(5).integers(0, 1000, 50_000).astype(np.int32)
    relation = pa.table({"block": [7], "places": pa.array([said], pa.list_(pa.int32()))})
    place = (7 << phrases.NUMBER_BITS) + np.arange(1000)
    out = phrases.merge_neighbours(False)(relation, pa.table({"place": place, "id": place}))
    pairs = [b for b in out.to_batches() if b.column("place").null_count == 0]
    assert max(b.num_rows for b in pairs) < sum(b.num_rows for b in pairs) / 8
    named = {p & (1 << phrases.NUMBER_BITS) - 1: (f - place[0], r - place[0], n) for b in pairs for p, f, r, n in zip(*[b.column(c).to_pylist() for c in ("place", "first", "rest", "n")])}
    counts = Counter(zip(said[:-1].tolist(), said[1:].tolist()))
    assert sorted(named.values()) == sorted((*pair, n) for pair, n in counts.items())
    merged = out.to_batches()[-1].column("places")[0].as_py()
    assert [named[m][:2] for m in merged[:-1]] == list(zip(said[:-1], said[1:])) and merged[-1] == -1


def test_pairs_travel_packed_by_part_and_are_counted_over_all_blocks():
    blocks, parts, ids, counts = (2, 7), 8, np.arange(1000) * 5, Counter()
    sent = []
    for block in blocks:
        said = np.random.default_rng(block).zipf(1.3, 50_000).clip(1, 1000).astype(np.int32) - 1
        relation = pa.table({"block": [block], "places": [phrases.pack(said)]})
        sent.append(phrases.merge_packed(False, parts)(relation, pa.table({"place": (block << phrases.NUMBER_BITS) + np.arange(1000), "id": ids})))
        pairs = Counter(zip(ids[said[:-1]].tolist(), ids[said[1:]].tolist()))
        assert sent[-1].num_rows == parts + 1  # not a row for each pair
        assert sum(len(x) for x in sent[-1].column("pairs").to_pylist() if x) < 6 * len(pairs)
        counts += pairs
    sent = pa.concat_tables(sent)
    counted = pa.concat_tables([phrases.count_part(30)(sent.filter(pc.equal(sent.column("part"), part))) for part in range(parts)])
    found = [x for x in counted.to_pylist() if x["id"] is not None]
    assert {(x["first"], x["rest"]): x["a"] for x in found} == {p: a for p, a in counts.items() if a >= 30}
    assert len({x["id"] for x in found}) == len(found) and counted.num_rows == len(found) + parts * len(blocks)
