"""Corpus operators against brute force, on small made-up rows with nulls, repeats and odd texts."""

from __future__ import annotations

import re
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardflow.llm import (bpe, components, embedding_dedup, line_dedup, mixing, personal_data, quality_rules, quotations,
                          simhash, toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, first int"


def prose(seed: int, words: int) -> str:
    """Made-up text of random short words in lines."""
    rng = np.random.default_rng(seed)
    letters = np.array(list("abcdefghij"))
    return " ".join("".join(rng.choice(letters, rng.integers(2, 7))) + ("\n" if rng.random() < 0.1 else "") for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base = [prose(i, 120) for i in range(30)]
    near = [b.replace(" ", " x ", 1) for b in base[:4]]
    odd = [None, "", " \n\t\n", "Menu\nmenu \n" + prose(99, 20), "a b c " * 300, "\U0001f600 é\n" * 40, prose(7, 20_000)]
    rows = [*base, *near, *odd, *[f"{prose(200 + i, 15)}\n MENU\t" for i in range(10)], base[5], base[5]]
    return [*enumerate(rows), (5, base[5]), (None, base[6]), (3, "another text of doc three")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, [None, "en", "de"][k % 3], f"s{k % 4}", None, "extra", k) for k, (i, t) in enumerate(texts)], DOCS).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_quality_measures_and_verdicts(docs, texts, none):
    def measures(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
        count = Counter(grams)
        repeated = {j for i, g in enumerate(grams) if count[g] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
                len(words) < 10 or 100 * len(repeated) > 20 * len(words))

    got = quality_rules.judge(docs)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert rows(got.select(*columns)) == sorted(((i, *measures(t)) for i, t in texts), key=str)
    assert got.filter("kept and base_failed").isEmpty()
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.judge(none).isEmpty()


def test_a_source_full_of_symbols_keeps_them(spark):
    plain = [(i, prose(i, 40), "en", "prose") for i in range(300)]
    code = [(1000 + i, prose(i, 40).replace(" ", " $ "), "en", "code") for i in range(300)]
    junk = [(5000, prose(1, 40).replace(" ", " $ "), "en", "prose")]
    kept = {r[0] for r in quality_rules.judge(spark.createDataFrame(plain + code + junk, "doc_id long, text string, lang string, source string")).filter("kept").select("doc_id").collect()}
    assert kept == {r[0] for r in plain + code}


def test_a_source_with_much_junk_loses_it(spark):
    # Made-up junk: an eighth of one source is full of symbols; another source holds only texts that are too short.
    good = [(i, prose(i, 40), "en", "clean" if i % 4 else "mixed") for i in range(1200)]
    junk = [(5000 + i, prose(i, 40).replace(" ", " $ "), "en", "mixed") for i in range(45)]
    short = [(9000, "too short", "en", "short")]
    got = quality_rules.judge(spark.createDataFrame(good + junk + short, "doc_id long, text string, lang string, source string"))
    assert {r[0]: r[1] for r in got.select("doc_id", "kept").collect()} == {r[0]: r[0] < 5000 for r in good + junk + short}


def test_every_measure_rejects(spark):
    # Made-up junk that passes the fixed rules, one text for each measure.
    words = prose(7000, 85).split()
    odd = {"symbol_share": " $ ".join(words), "repeat_share": " ".join(words + ["once", "upon", "a", "time", "there"] * 3),
           "dup_line_share": "\n".join(f"menu\n{' '.join(words[i: i + 4])}" for i in range(0, 80, 4)),
           "word_length": " ".join("".join(words[i: i + 5]) for i in range(0, 85, 5))}
    good = [(i, prose(i, 100), "en", "prose") for i in range(300)]
    got = quality_rules.judge(spark.createDataFrame(good + [(1000 + i, t, "en", "prose") for i, t in enumerate(odd.values())],
                                                    "doc_id long, text string, lang string, source string")).filter("doc_id >= 1000")
    assert {tuple(r) for r in got.select("doc_id", "base_failed", "kept").collect()} == {(1000 + i, False, False) for i in range(4)}


def test_common_lines_go(docs, texts, none):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()
    count = Counter(k for _, t in set(texts) for k in {key(x) for x in (t or "").split("\n")})
    for first in (False, True):
        seen, want = set(), []
        for i, t in sorted(set(texts), key=lambda x: (x[0] is not None, x[0] or 0)):
            stays = []
            for line in (t or "").split("\n"):
                common = key(line) and count[key(line)] >= 10
                if not common or first and key(line) not in seen:
                    stays.append(line)
                seen.add(key(line))
            want += [(i, "\n".join(stays))] * texts.count((i, t))
        assert rows(line_dedup.drop_common_lines(docs, keep_first=first).select("row.doc_id", "kept_text")) == sorted(want, key=str)
    assert line_dedup.drop_common_lines(none).isEmpty()


def groups(n: int, links: list[tuple[int, int]], ids: list[int | None]) -> list[int | None]:
    label = np.arange(n)
    components.merge_labels(label, np.array([a for a, _ in links], int), np.array([b for _, b in links], int))
    least = {r: min((i for i, x in zip(ids, label) if x == r and i is not None), default=None) for r in set(label)}
    return [least[r] for r in label]


def test_near_copies_by_fingerprint(docs, texts, none, monkeypatch):
    def mark(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        digests = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in digests) > len(digests))

    marks, ids = [mark(t) for _, t in texts], [i for i, _ in texts]
    links = [(a, b) for a in range(len(marks)) for b in range(a) if (marks[a] ^ marks[b]).bit_count() <= 4]
    want = sorted(((i, m - (m >> 63 << 64), c) for i, m, c in zip(ids, marks, groups(len(ids), links, ids))), key=str)
    for cell in (simhash.CELL, 1):  # also with every bucket spread over cells
        monkeypatch.setattr(simhash, "CELL", cell)
        assert rows(simhash.group_near_copies(docs).select("doc_id", "fingerprint", "component_id")) == want
    assert simhash.keep_one_of_each(docs).count() == len(set(groups(len(ids), links, list(range(len(ids))))))
    assert simhash.group_near_copies(none).isEmpty()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 70)] + [(100, 101)], "a long, b long")
    assert rows(components.connected_components(links)) == sorted([(i, 1) for i in range(1, 71)] + [(100, 100), (101, 100)], key=str)


def test_near_vectors(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=(6, 20))
    vectors = [v.tolist() for c in centre for v in c + rng.normal(size=(12, 20)) * 0.2]
    vectors += [vectors[0], None, [0.0] * 20, [float("nan")] * 20, [1.0, None], [1.0], [2.0]]
    found = [k for k, v in enumerate(vectors) if v and any(v) and None not in v and v[0] == v[0]]
    near = lambda a, b: len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95
    links = [(a, b) for a in found for b in found if b < a and near(vectors[a], vectors[b])]
    n = Counter(x for link in links for x in link)
    want = sorted(((i, n[i], c, i == c) for i, c in enumerate(groups(len(vectors), links, list(range(len(vectors)))))), key=str)
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    for cell in (embedding_dedup.CELL, 3):
        monkeypatch.setattr(embedding_dedup, "CELL", cell)
        assert rows(embedding_dedup.link_vectors(df)) == want


def test_token_ids_equal_the_tokenizers_library(docs, texts, spark):
    reference = Tokenizer.from_file(bpe.default_tokenizer())
    odd = [*[t for _, t in texts], "a<|endoftext|>b <|endoftext|>", "   x  \n\n y　z", "a" * 500, "don't I'LL 12³ ٣", "日本語\x00\x1f"]
    got = bpe.encoded_documents(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")).collect()
    assert len(got) == len(odd)
    for r in got:
        ids = reference.encode(odd[r["doc_id"]] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(ids)}I", r["ids"])) == ids
        assert r["decoded"] == (odd[r["doc_id"]] or "")


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "domain string, source string, tokens long")
    mixture = mixing.Mixture(levels=("domain", "source"), weights={"domain": {"a": 0.5, "b": 0.5}}, other=1.0, budget=400 / 2010, max_epochs=1)
    got = {tuple(r["node"]): round(r["budget"]) for r in mixing.leaf_budgets(leaves, mixture).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200}


def test_drawn_tokens_meet_the_budget(docs, none):
    drawn = mixing.draw(mixing.with_tree(docs), mixing.Mixture(budget=0.5))
    longest = drawn.agg(F.max("tokens")).first()[0]
    total, taken, leaves = drawn.agg(F.sum("tokens"), F.sum(F.col("tokens") * F.col("copies")), F.countDistinct("node")).first()
    assert 0.5 * total - 1 <= taken <= 0.5 * total + leaves * longest
    assert drawn.filter("tokens = 0 and copies > 0 or copies > 4").isEmpty()
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(none).isEmpty()


def test_personal_data(spark, none):
    # Made-up addresses and numbers.
    odd = ["mail a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 300.1.1.1 001.002.003.255", "4111 1111 1111 1111 4111-1111-1111-1112", "+1 (847) 555-7819 +12 +1((((9",
           None, "", "é\U0001f600 a@b.c", "1" * 5000, "a." * 9000 + "@x.y"]
    df = spark.createDataFrame(list(enumerate(odd)) + [(0, odd[0])], "doc_id long, text string")
    got = {r["doc_id"]: r["s"] for r in personal_data.find_spans(df).select("doc_id", personal_data.listed(F.col("base")).alias("s")).collect()}
    assert got[0] == "email:5:10,email:10:16" and got[1] == "ip:0:7,ip:8:15,ip:26:41" and got[2] == "" and got[3] == "phone:0:17"
    assert got[6] == "email:3:8" and got[8] == "email:0:18004" and {got[k] for k in (4, 5, 7)} == {""}
    text = df.filter("doc_id = 6").select(personal_data.redact(F.col("text"), F.expr("array(named_struct('kind', 'email', 'start', 3, 'end', 8))")))
    assert text.first()[0] == "é\U0001f600 [email]"
    assert personal_data.find_spans(none).isEmpty()


def test_personal_data_in_other_forms_is_added(spark):
    # Made-up addresses and numbers; every third text writes them in a form that the strict formats miss.
    rng, texts, want = np.random.default_rng(5), [], {}
    for i in range(600):
        a, b, c = (int(x) for x in rng.integers(1000, 9999, 3))
        phone, mail = f"1 (555) 555-{a}", f"user{b} (at) mail{c}.example.com"
        shown = [f"+{phone}", mail.replace(" (at) ", "@")] if i % 3 == 0 else [phone, mail] if i % 3 == 1 else [f"on 2024-01-15 10 we had {a} of {b}-{a}", "noon (at) home. Then"]
        text = f"{prose(i, 12)} {shown[i % 2]} {prose(i + 1, 5)}"
        texts.append((i, text))
        if i % 3 == 1:
            want[i] = [("email" if i % 2 else "phone", text.index(shown[i % 2]), text.index(shown[i % 2]) + len(shown[i % 2]))]
    got = {r["doc_id"]: [tuple(x) for x in r["added"]] for r in personal_data.find_spans(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert {k: v for k, v in got.items() if v} == want


def test_toxic_texts_are_told_apart_on_held_out_rows(spark, none):
    # A made-up insult marks the toxic texts.
    texts = [(i, prose(i, 60) + (" you zorkface " + prose(i + 1, 9)) * (i % 3 == 0)) for i in range(600)]
    df = spark.createDataFrame([*texts, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(7, None)], "doc_id long, toxic int")
    got = toxicity.score(df, labels, ~toxicity.held_out(F.col("doc_id")))
    judged = got.filter(toxicity.held_out(F.col("doc_id")) & (F.col("doc_id") < 600)).collect()
    assert np.mean([r["predicted"] == (r["doc_id"] % 3 == 0) for r in judged]) > 0.97
    assert got.count() == 602 and got.filter("score is null or score < 0 or score > 1").isEmpty()
    assert toxicity.score(df, labels.limit(0), F.lit(True)).filter("score > 0").isEmpty()
    assert toxicity.score(none, labels, F.lit(True)).isEmpty()


def test_two_labels_are_enough_for_scores(spark, monkeypatch):
    # A made-up insult, known from one text.
    df = spark.createDataFrame([(0, "you zorkface"), (1, "a fine day"), (2, "that zorkface again"), (3, "a day"), (4, "word " * 200_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int")
    found = []
    for held in (toxicity.HELD_GRAMS, 0):  # also with all counts in tables
        monkeypatch.setattr(toxicity, "HELD_GRAMS", held)
        found.append({r["doc_id"]: r["score"] for r in toxicity.score(df, labels, F.lit(True)).collect()})
    assert found[0] == pytest.approx(found[1], abs=1e-6)
    assert found[0][2] > 0.5 > found[0][3]


def test_every_letter_sequence_counts(spark, monkeypatch):
    texts = [(i, prose(i, 30) + " zorkface" * (i == 0)) for i in range(40)]  # one made-up insult, written once
    docs = spark.createDataFrame([*texts, (100, "zorkfaces unheard"), (101, None)], "doc_id long, text string")
    labelled = spark.createDataFrame([(t, int(i % 2 == 0)) for i, t in texts], "text string, toxic int")
    count = [Counter(), Counter()]
    pieces = lambda word: [f"^^^^{word}$"[k: k + 5] for k in range(len(word) + 1)]
    for i, t in texts:
        count[i % 2 == 0].update(g for w in t.split() for g in pieces(w))

    def chance(n, gram, weight=0):
        after, lower = [v for g, v in n.items() if g[:-1] == gram[:-1]], shared(gram[1:])
        return (max(n[gram] - 0.75, 0) + (weight + 0.75 * len(after)) * lower) / (sum(after) + weight) if after else lower

    def shared(gram):
        longer = {g[-len(gram) - 1:] for n in count for g in n}
        return chance(Counter(g[1:] for g in longer), gram) if gram else 1 / len({g[-1] for g in longer})

    weight = toxicity.ToxicityPolicy().weight
    words = toxicity.learn(docs, labelled).cache()
    got = {r["word"]: r["evidence"] for r in words.collect()}
    assert set(got) == {w for _, t in texts for w in t.split()} | {"zorkfaces", "unheard"}
    for word in ("zorkface", "zorkfaces", "unheard", texts[3][1].split()[0]):
        want = sum(np.log(chance(count[1], g, weight) / chance(count[0], g, weight)) for g in pieces(word))
        assert got[word] == pytest.approx(want)
    assert got["zorkface"] > 0
    held = toxicity.LetterModels({r["gram"]: (r["n_0"], r["n_1"]) for r in toxicity.count_grams(labelled).collect()}, toxicity.ToxicityPolicy())
    assert [held.words[w] for w in got] == pytest.approx(list(got.values()))  # also where workers hold the counts
    found = []
    for common in (toxicity.COMMON_WORDS, 5):  # also with most words joined to the documents
        monkeypatch.setattr(toxicity, "COMMON_WORDS", common)
        found.append(sorted(tuple(r) for r in toxicity.evidence_of(words, 12)(docs).collect()))
    assert len(found[0]) == 42 and np.allclose(found[0], found[1])


def test_quotes_show_the_conversation(spark):
    # Made-up messages: 3 answers 2, which answers 1; 4 quotes a deleted message that quoted 1; 5 quotes nothing known.
    mail = [(1, "user", "Hello there\nsecond line"), (2, "assistant", "> hello  THERE\n\nHi!"), (3, "user", "> > Hello there\n> Hi!\nThanks"),
            (4, "user", "> deleted words\n>> second line\nMe too"), (5, "user", "> unknown\nNew topic"), (6, None, None), (None, "user", "> Hi!\nlost")]
    got = {r["message_id"]: (r["conversation_id"], r["turn"], r["parent_id"], r["text"]) for r in
           quotations.link_conversations(spark.createDataFrame(mail, "message_id long, role string, text string")).collect()}
    assert got == {1: (1, 0, None, "Hello there\nsecond line"), 2: (1, 1, 1, "Hi!"), 3: (1, 2, 2, "Thanks"), 4: (1, 1, 1, "Me too"),
                   5: (5, 0, None, "New topic"), 6: (6, 0, None, ""), None: (None, 0, None, "lost")}


def test_replies_find_the_nearest_message_with_the_quoted_history(spark):
    # Made-up short messages, many of them equal, quoted whole, in part or with another history.
    rng = np.random.default_rng(3)
    said = ["Thanks!", "Yes.", "No, later", "See you\nat noon", "Fine by me\nand by Ann"]
    mail: list[tuple[int, str, str]] = []
    for i in range(300):
        text = said[rng.integers(len(said))]
        if mail and rng.random() < 0.8:
            lines = mail[rng.integers(len(mail))][2].split("\n")
            lines = [x for x in lines if not x.startswith("> > ")] if rng.random() < 0.5 else lines
            text = "\n".join(["> " + x for x in lines[rng.integers(2) * (len(lines) > 2):]] + [text])
        mail.append((i, "user", text))

    def levels(text):
        found = {}
        for line in text.split("\n"):
            body = line.replace("> ", "")
            found.setdefault((len(line) - len(body)) // 2, []).append(" ".join(body.lower().split()))
        return found

    parsed = [levels(t) for _, _, t in mail]

    def parent(i):
        quoted = {k - 1: v for k, v in parsed[i].items() if k}
        for depth in sorted(quoted, reverse=True) if 0 in quoted else []:
            upto = lambda x: {k: v for k, v in x.items() if k <= depth}
            same = [j for j in range(i) if depth in parsed[j] and upto(parsed[j]) == upto(quoted)]
            if same:
                return same[-1]
        for depth in sorted(quoted):
            weight = Counter()
            for line in quoted[depth]:
                writers = [j for j in range(i) if line in parsed[j].get(0, [])]
                if writers:
                    weight[writers[-1]] += len(line)
            if weight:
                return max(weight, key=lambda j: (weight[j], j))
        return None

    found = quotations.link_conversations(spark.createDataFrame(mail, "message_id long, role string, text string"))
    assert {r["message_id"]: r["parent_id"] for r in found.collect()} == {i: parent(i) for i in range(300)}


def test_quotations_in_odd_tables(spark, none):
    # Made-up messages: a repeated row, a very long text, and columns that the result also has.
    long = "word " * 100_000
    mail = [(1, "user", long, 7), (2, "user", f"> {long}\nRead it", 7), (2, "user", f"> {long}\nRead it", 7), (3, None, "", None)]
    got = quotations.link_conversations(spark.createDataFrame(mail, "message_id long, role string, text string, turn int"))
    assert rows(got.select("message_id", "parent_id", "conversation_id", "turn")) == [(1, None, 1, 0), (2, 1, 1, 1), (2, 1, 1, 1), (3, None, 3, 0)]
    assert quotations.link_conversations(none.select(F.col("doc_id").alias("message_id"), F.col("lang").alias("role"), "text")).isEmpty()
