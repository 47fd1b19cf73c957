"""Document operators against plain versions of what they compute, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homelens.llm import (decontamination, language_id, mixing, personal_data, quality, repeated_text, sharding,
                          simhash, token_counts, winnowing)
from homelens.operators import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, node string"
WORDS = {"en": "the of and water stone river house light winter garden".split(),
         "de": "der und nicht wasser stein fluss haus licht garten zwischen".split()}


def sentence(seed: int, lang: str = "en", words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + pick.choice(["", "", "s", "en"]) for _ in range(words))


def table(spark, rows):
    """Rows of (doc_id, text[, lang[, source]]) with further columns whose names operators use inside."""
    full = [(*r, *[None] * (4 - len(r)), 1, "own", "own") for r in rows]
    return spark.createDataFrame(full, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Missing, empty, blank, very long, repeated and near-repeated texts; missing values; a repeated row."""
    long_text = " ".join(sentence(k, words=400) for k in range(20))
    rows = [(1, None, "en", "a"), (2, "", "en", "a"), (3, " \n\t", None, None), (4, sentence(1), "en", "a"),
            (5, sentence(1), "en", "b"), (6, sentence(1) + " x", "de", "b"), (7, long_text, "en", "a"),
            (8, sentence(2, "de"), "de", "b"), (8, sentence(2, "de"), "de", "b"), (9, "a", "en", None),
            (10, "é😀" * 90, None, "a"), (11, "z" * 500, "en", "a"), (12, long_text[1000:3000], "en", "b")]
    return table(spark, rows)


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


def rows_of(df):
    return [r.asDict() for r in df.collect()]


# Token counts

@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_library(spark, odd, empty, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    extra = table(spark, [(20, "a<|endoftext|>b  c\n\n d's"), (21, "࢏౜ x"), (22, "12ab١٢ 　\x85!?")])
    docs = odd.unionByName(extra)
    counted = docs.select("text", token_counts.token_count(spark, F.col("text"), tokenizer_file).alias("n"))
    for row in counted.collect():
        assert row["n"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids)
    assert empty.select(token_counts.token_count(spark, F.col("text"), tokenizer_file)).count() == 0


# Mixing

def test_shortage_goes_to_siblings_first(spark):
    sizes = spark.createDataFrame([("x", "en", 10.0), ("x", "de", 1000.0), ("y", "en", 1000.0), (None, "en", 0.0)], "a string, b string, tokens double")
    got = {(r["a"], r["b"]): r["budget"] for r in mixing.leaf_budgets(sizes, ["a", "b"], [{}, {}], 0.2, 1).collect()}
    half = 0.2 * 2010 / 2
    assert got[("x", "en")] == pytest.approx(10) and got[("x", "de")] == pytest.approx(half - 10)
    assert got[("y", "en")] == pytest.approx(half) and got[(None, "en")] == 0


def test_mixture_meets_its_budgets(spark, odd, empty):
    docs = table(spark, [(k, sentence(k, words=20), "en" if k % 4 else "de", f"s{k % 3}") for k in range(400)])
    levels = {"lang": docs["lang"], "source": docs["source"]}
    mixed = mixing.mix(docs, levels, [{"en": 1.0, "de": 1.0}, {}], seed=5, max_epochs=3)
    used = {r["lang"]: r["n"] for r in mixed.groupBy("lang").agg(F.sum(F.col("mix_epochs") * 20).alias("n")).collect()}
    assert used["en"] == pytest.approx(4000, abs=60) and used["de"] == pytest.approx(4000, abs=60)
    again = mixing.mix(docs, levels, [{"en": 1.0, "de": 1.0}, {}], seed=5, max_epochs=3)
    assert sorted(map(str, rows_of(mixed))) == sorted(map(str, rows_of(again)))
    assert mixing.keep_balanced(odd).columns == odd.columns
    assert mixing.keep_balanced(odd).count() <= odd.count()
    assert mixing.keep_balanced(empty).count() == 0


# Repeated text

def plain_removal(docs: list[tuple[int, bytes]]):
    seen, left = set(), {}
    for doc_id, text in sorted(docs):
        gone = np.zeros(len(text), dtype=bool)
        for k in range(len(text) - 99):
            if text[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(text[k:k + 100])
        left[doc_id] = (len(text), int(gone.sum()), np.frombuffer(text, dtype=np.uint8)[~gone].tobytes())
    return left


def test_repeated_strings_are_removed(spark, odd, empty):
    docs = odd.where("doc_id != 8").unionByName(table(spark, [(30, sentence(4)[:150] + "||" + sentence(1)[40:260]), (31, "q" + sentence(4))]))
    truth = plain_removal([(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()])
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in repeated_text.without_repeats(docs).collect()}
    assert got == truth and sum(n for _, n, _ in truth.values()) > 1000
    assert repeated_text.without_repeats(empty).count() == 0
    same = [r["n_removed"] for r in repeated_text.without_repeats(odd.where("doc_id = 8")).collect()]
    assert same == [0, 0]


def test_texts_that_share_an_id_are_told_apart(spark):
    shared, texts = sentence(5)[:200], [sentence(6), "short", None]
    texts += [shared + sentence(7), shared + sentence(8)]
    for doc_id in (None, 3):
        got = repeated_text.without_repeats(table(spark, [(doc_id, t) for t in texts])).collect()
        kept = [bytes(r["kept"]).decode() for r in got]
        whole = {t or "" for t in texts}
        assert len(kept) == len(texts) and len(whole & set(kept)) == 4
        assert {r["doc_id"] for r in got} == {doc_id} and sum(r["n_removed"] for r in got) >= 200


def test_segments_of_a_common_phrase_spread(spark):
    phrase = sentence(70)[:90]
    texts = [f"{sentence(k, words=12)} {phrase}{'!' * 30 if k % 9 == 0 else ''} {sentence(k + 5000, words=12)}" for k in range(3000)]
    docs = table(spark, list(enumerate(texts)))
    found = repeated_text.described(repeated_text.with_keys(docs), common=512)
    assert found.groupBy("gram").count().agg(F.max("count")).first()[0] < 1000
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in repeated_text.without_repeats(docs, common=512).collect()}
    truth = plain_removal([(k, t.encode()) for k, t in enumerate(texts)])
    assert got == truth and sum(n for _, n, _ in truth.values()) > 10000


def test_suffix_array_is_in_order():
    pick = random.Random(7)
    for _ in range(100):
        texts = [bytes(pick.choice(b"ab") for _ in range(pick.randint(1, 12))) for _ in range(pick.randint(1, 6))]
        place, prefix = repeated_text.suffix_array(texts)
        joined, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
        suffixes = [joined[p:ends[np.searchsorted(ends, p, side="right")]] for p in place]
        assert suffixes == sorted(suffixes) and len(suffixes) == len(joined)
        for a, b, shared in zip(suffixes, suffixes[1:], prefix[1:]):
            assert shared == len(os.path.commonprefix([a, b]))


# Sharding

def test_shards_are_even_and_numbered(spark, odd, empty, tmp_path):
    docs = table(spark, [(k, sentence(k, words=5 + k % 40)) for k in range(600)])
    sizes = sharding.slot_sizes(docs)
    one = sharding.balanced_map(docs, 6, str(tmp_path / "maps"))
    placed = sharding.with_shard(docs, one)
    held = [r["n"] for r in placed.groupBy("shard").agg(F.sum(sharding.record_size(F.col("text"))).alias("n")).collect()]
    assert len(held) == 6 and max(held) < 1.02 * min(held)
    numbers = {}
    for r in sharding.numbered(placed.select("doc_id", "shard", "virtual_slot"), ["doc_id"]).collect():
        numbers.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(n) == list(range(len(n))) for n in numbers.values())
    more = sharding.edit_map(one, sizes, 7)
    moved = one.join(more.withColumnRenamed("shard", "to"), "virtual_slot").join(sizes, "virtual_slot").where("shard != to")
    assert more.agg(F.max("version")).first()[0] == 2
    assert moved.agg(F.sum("bytes")).first()[0] < 0.25 * sum(held)
    assert sharding.shard_documents(odd).count() == odd.count()
    assert sharding.shard_documents(empty).count() == 0


# Personal data: all addresses and numbers below are made up for the test.

def test_patterns_follow_their_expressions():
    pick = random.Random(2)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(pick.choice(["a", "@", ".", "_", "1", "25", " ", "b.c", "-", "é"]) for _ in range(pick.randint(0, 25)))
        truth = {("email", *m.span()) for m in email.finditer(text)}
        truth |= {("ip", *m.span()) for m in address.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))}
        assert {s for s in personal_data.pattern_spans(text) if s[0] in ("email", "ip")} == truth


def test_personal_data_is_found(spark, odd, empty):
    text = "Call +1 (555) 010-7788 or write to joe.doe@mail.example.com from 10.0.0.1, card 4111 1111 1111 1111."
    docs = odd.unionByName(table(spark, [(40 + k, text.replace("7788", f"7{k:03d}")) for k in range(20)]))
    field = personal_data.learned_field(docs)
    found = {r["doc_id"]: r["f"] for r in docs.select("doc_id", personal_data.personal_spans(spark, F.col("text"), field).alias("f")).collect()}
    assert [s["kind"] for s in found[40]["base"]] == ["phone", "email", "ip", "card"]
    assert all({tuple(s) for s in f["base"]} <= {tuple(s) for s in f["spans"]} for f in found.values())
    assert not any(found[k]["spans"] for k in range(1, 13))
    without_code = "Please call (555) 010-7788 today"
    assert ("phone", 12, 26) in personal_data.all_spans(without_code, field, [])
    assert not personal_data.learned_field(empty).weights


# SimHash

def plain_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + n]) for k in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, odd, empty):
    near = table(spark, [(50 + k, sentence(9, words=300) + " end" * (k % 4)) for k in range(12)])
    docs = odd.unionByName(near)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    prints = {i: plain_fingerprint(t, 3) for i, t in texts.items()}
    groups = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            groups[a] = min(groups[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert all(r["fingerprint"] % (1 << 64) == prints[r["doc_id"]] and r["component_id"] == groups[r["doc_id"]] for r in got)
    kept = simhash.keep_first_of_group(docs)
    assert {r["doc_id"] for r in kept.collect()} == set(groups.values()) and kept.columns == docs.columns
    assert simhash.near_duplicates(empty).count() == 0


def test_bit_sliced_distances():
    values = np.random.default_rng(1).integers(0, 1 << 10, 200, dtype=np.uint64)
    for radius in (0, 1, 2, 3):
        a, b = simhash.close_pairs(values, simhash.bit_planes(values), len(values), radius)
        assert set(zip(a.tolist(), b.tolist())) == {(i, j) for i in range(200) for j in range(200)
                                                    if int(values[i] ^ values[j]).bit_count() <= radius}


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    roots = {r["node"]: r["root"] for r in components.component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 140), 100)}


# Quality

def test_quality_of_held_out_texts(spark, odd, empty):
    rows = [(k, sentence(k) if k % 2 else " | ".join(f"{w}%%%" for w in sentence(k).split()), "en", f"s{k % 2}") for k in range(300)]
    docs = table(spark, rows).unionByName(odd.withColumn("doc_id", F.col("doc_id") + 1000))
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(200)] + [(250, None, None)], "doc_id long, quality int, toxic int")
    model = quality.learned_quality(docs, labels)
    score = quality.quality_scores(spark, F.col("text"), F.col("lang"), F.col("source"), model)
    got = {r["doc_id"]: r["s"]["quality_score"] for r in docs.select("doc_id", score.alias("s")).collect()}
    assert np.mean([(got[k] >= 0.5) == bool(k % 2) for k in range(200, 300)]) > 0.95
    assert all(0 <= s <= 1 for s in got.values())
    assert quality.learned_quality(empty, labels.limit(0)) is None


# Language

def test_language_of_unseen_texts(spark, odd, empty):
    learned = table(spark, [(k, sentence(k, lang), lang) for k in range(40) for lang in ("en", "de")])
    samples = language_id.labelled_sample(learned)
    unseen = table(spark, [(100 + k, sentence(100 + k, lang), lang) for k in range(20) for lang in ("en", "de")])
    got = unseen.select("lang", language_id.language(spark, F.col("text"), samples).alias("f")).collect()
    assert all(r["f"]["lang"] == r["lang"] and 0 < r["f"]["score"] <= 1 for r in got)
    strange = {r["doc_id"]: r["f"] for r in odd.select("doc_id", language_id.language(spark, F.col("text"), samples).alias("f")).collect()}
    assert [strange[k]["lang"] for k in (1, 2, 3)] == ["und"] * 3 and strange[7]["lang"] == "en"
    assert language_id.labelled_sample(empty) == {} and language_id.keep_identified(empty).count() == 0
    assert language_id.keep_identified(odd).columns == odd.columns


def test_unlabelled_texts_stay(spark):
    docs = table(spark, [(1, sentence(1)), (2, "水"), (3, None), (4, " 12 - 3!\n"), (5, "\n\n1 é")])
    assert {r["doc_id"] for r in language_id.keep_identified(docs).collect()} == {1, 2, 5}


def test_every_language_is_learned(spark):
    pick = random.Random(3)
    # Invented languages: words of random letters, and two scripts of 600 signs each.
    words = {f"l{k}": ["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(12)] for k in range(70)}
    words |= {"han": [chr(0x4E00 + k) for k in range(600)], "hangul": [chr(0xAC00 + k) for k in range(600)]}
    rows = [(n, " ".join(pick.sample(w, len(w))), lang) for n, (lang, w) in enumerate(words.items())]
    samples = language_id.labelled_sample(table(spark, rows))
    assert set(samples) == set(words)
    texts = [" ".join(w[-10:][::-1]) for w in words.values()]
    assert language_id.CrossParser(tuple(samples), tuple(samples.values())).predict(texts)[0] == list(words)


def test_many_long_texts_take_little_memory_at_once():
    parser = language_id.CrossParser(("de", "en"), (sentence(1, "de"), sentence(1, "en")))
    texts = [sentence(k, lang) * 250 for k in range(2, 50) for lang in ("de", "en")] + [None, ""]
    alone = [parser.predict([t]) for t in texts[:2] + texts[-2:]]
    tracemalloc.start()
    names, score = parser.predict(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(len(t or "") for t in texts) > 8_000_000 and peak < 40_000_000
    assert [n for n, _ in alone] == [[n] for n in names[:2] + names[-2:]]
    assert [s[0] for _, s in alone] == [*score[:2], *score[-2:]]


# Decontamination

def test_leaks_within_the_edit_budget(spark, odd, empty):
    items = [(1, sentence(60, words=30)), (2, sentence(61, words=50)), (3, "short"), (4, None), (5, sentence(62, words=300))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    one, two, five = items[0][1], items[1][1], items[4][1]
    edited = two[:50] + "#" + two[51:90] + two[92:]
    rows = [(70, f"{sentence(63)} {one.upper()} {sentence(64)}"), (71, sentence(65) + " " + edited.replace(" ", "\n")),
            (72, one[:len(one) // 2] + sentence(66)), (73, five[100:1200])]
    docs = odd.unionByName(table(spark, rows))
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert got == {(70, 1): 0, (71, 2): 3, (73, 5): 0}
    kept = decontamination.keep_uncontaminated(docs, benchmark)
    assert kept.count() == docs.count() - 3 and kept.columns == docs.columns
    assert decontamination.benchmark_leaks(empty, benchmark).count() == 0
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


# Winnowing

def test_winnowing_chooses_the_rightmost_smallest():
    text = "ab" * 100 + sentence(3)
    for sample in (text, text[:30], text[:5], "x" * 300):
        grams = [int(h) >> 32 for h in winnowing.gram_hashes(winnowing.code_points(sample), min(20, len(sample)))]
        width = min(100, len(grams))
        truth = sorted({max(k for k in range(s, s + width) if grams[k] == min(grams[s:s + width])) for s in range(len(grams) - width + 1)})
        assert winnowing.Fingerprint(sample, 20, 100).positions.tolist() == truth


def test_half_of_a_short_text_is_recognised():
    texts = [sentence(k)[:30 + k] for k in range(0, 200, 2)]
    for text, other in zip(texts, [sentence(k, "de") for k in range(len(texts))]):
        whole = winnowing.Fingerprint(text)
        edited = winnowing.Fingerprint(winnowing.spliced(text, other))
        assert whole.likeness(edited) > whole.likeness(winnowing.Fingerprint(other))


def test_each_text_meets_the_next(spark, odd, empty):
    docs = odd.where("doc_id != 8").unionByName(table(spark, [(None, sentence(80))]))
    rows = sorted(docs.collect(), key=lambda r: -(r["doc_id"] or -1))
    texts = [r["text"] or "" for r in rows]
    got = {r["doc_id"]: r for r in winnowing.with_following(docs).select("range", "guest", "doc_id", "text")
           .mapInArrow(winnowing.compare_edits, winnowing.EDIT_COLUMNS).collect()}
    assert len(got) == len(rows)
    for k, row in enumerate(rows):
        edited = winnowing.spliced(texts[k], texts[(k + 1) % len(rows)])
        assert got[row["doc_id"]]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[4]["fingerprint"] == got[5]["fingerprint"] and got[5]["near_next"] == 1
    assert winnowing.with_following(empty).count() == 0
    assert winnowing.text_fingerprints(odd).count() == odd.count()


def test_fingerprints_leave_a_large_batch_in_parts():
    texts = [sentence(k, words=400) for k in range(4_000)]
    n = len(texts)
    batch = pa.RecordBatch.from_pydict({"range": [0] * n, "guest": [False] * n, "doc_id": list(range(n)), "text": texts})
    sizes = [(b.num_rows, b.nbytes) for b in winnowing.compare_edits(iter([batch]))]
    assert sum(rows for rows, _ in sizes) == n - 1 and max(size for _, size in sizes) < 1.1 * winnowing.RESULT_CHARS
