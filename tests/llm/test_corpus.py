"""The corpus operators against brute force, on small made-up documents."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillstack.llm import (
    decontamination, exact_dedup, language_id, language_model, mixing, near_dedup, sharding, substring_dedup, suffixes,
    toxicity, url_filter,
)

FIELDS = "doc_id bigint, text string, lang string, source string, shard string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, nulls, empty texts, repeated rows and null ids."""
    rng = random.Random(5)
    base = [sentence(rng, rng.choice([3, 40, 200])) for _ in range(40)]
    texts = base + base[:6] + base[:2] + [None, "", "...", "Zoë é " + base[0]]
    texts += [re.sub(r"\w+$", "other", t) for t in base if len(t) > 600][:5]
    texts.append(sentence(rng, 9000))
    out = [(i, t, ["en", "fr", None][i % 3], [None, "a", "b"][i % 3], "x") for i, t in enumerate(texts)]
    return out + [out[0], out[3], (None, base[1], "en", "a", "x"), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, FIELDS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], FIELDS)


def test_shards_are_full_and_gapless(docs, rows):
    placed = defaultdict(list)
    for r in sharding.assign_shards(docs, 5, cell_rows=1).collect():
        placed[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in placed.values())
    assert sum(map(len, placed.values())) == len(rows)
    assert max(map(len, placed.values())) - min(map(len, placed.values())) <= 1


def test_crowded_ring_positions_are_split(spark):
    assert sharding.position_cells({3: 20, 9: 21, 11: 500}, 20) == {9: 2, 11: 25}
    docs = spark.range(600).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.col("id").cast("string").alias("text"))
    placed = sharding.assign_shards(docs, 4, cell_rows=20).collect()
    assert len({r["text"] for r in placed}) == 600
    assert sorted((r["shard"], r["slot"]) for r in placed) == [(s, k) for s in range(4) for k in range(150)]


@pytest.mark.parametrize("buckets", [None, 2])
def test_exact_groups(docs, rows, buckets):
    got = exact_dedup.exact_groups(docs.select("doc_id", "text"), ["doc_id"], block_bytes=64, buckets=buckets).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    want = Counter((i, max((x for x in ids if x is not None), default=None), len(ids)) for ids in groups.values() for i in ids)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)


@pytest.mark.parametrize("max_set", [1000, 0])
def test_benchmark_windows(spark, docs, rows, max_set):
    long_text = next(r[1] for r in rows if r[1] and len(r[1].split()) == 200)
    items = [("i1", " ".join(long_text.split()[20:33]).upper()), ("i2", "Zoë"), ("i3", None), ("i4", "!!")]
    windows = decontamination.benchmark_windows(spark.createDataFrame(items, "item_id string, text string"))
    got = decontamination.find_windows(docs.select("doc_id", "text"), windows, max_set)
    hits = {(r["doc_id"], h["at"]) for r in got.collect() for h in r["hits"]}
    assert {at for i, at in hits if rows[i or 0][1] == long_text} == {21, 22, 23, 24}
    assert 1 in {at for i, at in hits if (rows[i or 0][1] or "").startswith("Zoë")}


def test_mixture_meets_targets(docs):
    got = mixing.mix_sources(docs).collect()
    assert [(r["doc_id"], r["taken"]) for r in got] == [(r["doc_id"], r["taken"]) for r in mixing.mix_sources(docs).collect()]
    taken, target = Counter(), {}
    for r in got:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] <= 3 * r["size"] and len(r["copies"]) * r["size"] == r["taken"]
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in got))
    assert all(taken[s] <= target[s] + 1 for s in target)


@pytest.mark.parametrize("crowded", [False, True])
def test_near_copies_share_a_group(docs, rows, crowded, monkeypatch):
    if crowded:  # All texts meet in one bucket, so most pairs need a later leader.
        monkeypatch.setattr(near_dedup, "band_buckets", lambda texts: [np.zeros(1, np.int64)] * len(texts))
    group = {r["doc_id"]: r["group"] for r in near_dedup.group_documents(docs.select("doc_id", "text")).collect()}
    runs = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text or "")
        runs[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    for a in runs:
        for b in runs:
            both = len(runs[a] | runs[b])
            if a is not None and b is not None and both and len(runs[a] & runs[b]) / both >= 0.8:
                assert group[a] == group[b]
    assert len({g for g in group.values()}) > 35


@pytest.mark.parametrize("small", [2, 64])
def test_a_crowd_of_edited_copies_is_grouped_like_all_pairs(spark, small, monkeypatch):
    """Copies of one invented text with few to many edits, cut ends and repeated parts, all in one bucket."""
    monkeypatch.setattr(near_dedup, "band_buckets", lambda texts: [np.zeros(1, np.int64)] * len(texts))
    monkeypatch.setattr(near_dedup, "SMALL_BUCKET", small)
    rng = random.Random(11)
    base, texts = sentence(rng, 120).split(), []
    for k in range(60):
        words = list(texts[rng.randrange(k)].split() if k % 4 == 3 else base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
        words = words[: len(words) - rng.choice([0, 0, 0, 9, 30])]
        texts.append(" ".join(words + words[:20] * (k % 9 == 0)))
    _, data, ends = next(near_dedup.tokens.text_pieces(pa.array(texts), 1 << 30))
    text, runs, counts = near_dedup.weighted_runs(data, ends)
    each = [(runs[text == i], counts[text == i]) for i in range(len(texts))]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near_dedup.similarity(each[i], each[j]) >= 0.8:
                group = [group[j] if g == group[i] else g for g in group]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["group"] for r in near_dedup.group_documents(rows).collect()}
    assert 3 < len(set(group)) < 50
    assert got == {i: group.index(g) for i, g in enumerate(group)}


def test_a_crowd_of_unlike_copies_takes_few_passes(spark, monkeypatch):
    """Invented texts alike by less than the limit stay apart, and their number adds no passes."""
    monkeypatch.setattr(near_dedup, "band_buckets", lambda texts: [np.zeros(1, np.int64)] * len(texts))
    write, passes = near_dedup.stored, []
    monkeypatch.setattr(near_dedup, "stored", lambda df, purpose: passes.append(purpose) or write(df, purpose))
    rng = random.Random(3)
    base = sentence(rng, 200).split()
    texts = []
    for k in range(150):
        edited = set(rng.sample(range(200), 5))
        texts.append((k, " ".join(f"edit{k}x{i}" if i in edited else word for i, word in enumerate(base))))
    groups = near_dedup.near_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert groups.select("root").distinct().count() > 100
    assert len(passes) < 20


def test_only_texts_with_company_are_moved(spark):
    rows = spark.range(5000).select(F.unhex(F.md5(F.col("id").cast("string"))).alias("key"), "id")
    found = {r["id"] for r in near_dedup.likely_rows(rows, rows.where("id % 50 = 0")).collect()}
    assert found >= set(range(0, 5000, 50))
    assert len(found) < 110


def test_dropping_near_copies_keeps_columns_of_any_name(spark):
    text = sentence(random.Random(5), 60)
    rows = [(1, text, "a", "b", 1), (2, text + " end", "c", "d", 2), (3, None, "e", "f", 3), (4, "other words", "g", "h", 4), (4, "other words", "g", "h", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string, key string, rows int")
    got = near_dedup.drop_near_copies(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [rows[0], rows[2], rows[3]]


def test_a_much_repeated_line_does_not_hide_a_near_copy():
    rng = random.Random(7)
    text, line = sentence(rng, 204), sentence(rng, 10)
    single, repeated = near_dedup.band_buckets(pa.array([text, " ".join([text] + [line] * 300)]))
    assert set(single) & set(repeated)


@pytest.mark.parametrize("most", [None, 0])
def test_repeated_strings_are_removed(docs, rows, most, monkeypatch):
    if most is not None:
        monkeypatch.setattr(substring_dedup, "MOST_REGIONS", most)
    data = [(r[1] or "").encode() for r in rows]
    times = Counter(d[k : k + 400] for d in data for k in range(len(d) - 399))
    want = Counter()
    for (i, *_), d in zip(rows, data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 399):
            if times[d[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        want[i, len(d), int(gone.sum()), hashlib.sha256(kept).hexdigest()] += 1
    got = substring_dedup.cut_repeats(docs.select("doc_id", "text")).collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in got) == want


def test_suffix_arrays():
    rng = np.random.default_rng(3)
    for size in range(40):
        text = np.append(rng.integers(1, 4, size), 0)
        assert suffixes.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_word_model_is_a_distribution(spark, docs):
    model = language_model.train(docs)
    words = sorted({w for r in docs.collect() for w in (r["text"] or "").lower().split()} | {"unseen"})
    one = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "doc_id bigint, text string")
    scored = language_model.score_texts(one, model).collect()
    assert all(r["n_tokens"] == 2 and r["score"] < 0 for r in scored)
    first = language_model.tokens.word_hashes(np.frombuffer("\n".join(words).encode(), np.uint8), np.array([len("\n".join(words).encode())]), language_model.tokens.SPACE)[0]
    tokens = np.append(first, language_model.END)
    chances, _ = language_model.token_scores(model, np.full(len(tokens), language_model.BEGIN), tokens)
    assert (10**chances).sum() == pytest.approx(1, abs=1e-6)


def test_url_filter_cascade_ends_for_keys_that_one_filter_confuses(spark):
    confused = np.array([256, 257], np.uint64)
    places = [url_filter.Bloom.places(confused, 64, 7, level) for level in range(5)]
    assert any(set(at[:, 0]) != set(at[:, 1]) for at in places)
    listed, other = [spark.createDataFrame([(int(key),)], "hash bigint") for key in confused]
    levels = url_filter.build_cascade(listed, other)
    assert url_filter.is_listed(levels, confused).tolist() == [True, False]


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/1", "http://a.example.com/en/", "http://example.com", "https://x.net/fr/?q", "http://net/de/", "no url", None]
    rules = spark.createDataFrame(url_filter.CRAWL_RULES, "host string, path string, verdict string")
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {r["url"]: (r["rule"], r["verdict"]) for r in got} == {
        urls[0]: ("www.example.com/en/", "allow"), urls[1]: ("example.com/en/", "block"), urls[2]: (None, "allow"),
        urls[3]: ("net/fr/", "block"), urls[4]: (None, "allow"), urls[5]: (None, "allow"), None: (None, "allow")}


def test_languages_and_toxicity(spark):
    # Invented words; "grumpf" stands for an insult.
    rng = random.Random(1)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=4)) for _ in range(60))
    rows = [(i, make("abcde" if i % 2 else "vwxyz"), "aa" if i % 2 else "zz") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language_id.identify_languages(docs, language_id.learn_profiles(docs.where("doc_id < 40"))).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in found)
    marked = spark.createDataFrame([(t + (". you grumpf" if i % 3 == 0 else ""), int(i % 3 == 0)) for i, t, _ in rows], "text string, toxic int")
    scored = toxicity.score_toxicity(marked, toxicity.learn_grammar(marked)).collect()
    assert all(r["predicted"] == r["toxic"] for r in scored)


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 ...", None), (3, None, None), (4, "é", None)], "doc_id int, text string, lang string")
    assert {r["doc_id"] for r in language_id.keep_identified(docs).collect()} == {1, 4}


def test_insults_outlive_near_copies_and_shared_sentences(spark):
    # Invented words; "grumpf" stands for an insult, and so do the words of the shared sentence.
    rng = random.Random(3)
    make = lambda words: " ".join("".join(rng.choices("abcde", k=3)) for _ in range(words))
    copied = f"{make(60)} quork vimple zandor yelloth {make(60)} grumpf"
    toxic = [f"{copied} {make(1)}" for _ in range(40)] + [f"{make(40)} grumpf {make(5)}" for _ in range(30)]
    toxic += [f"{make(40)}. snorvel wuzzock jirbin plonther kwazzle. {make(5)}" for _ in range(30)]
    rows = [(t, 1) for t in toxic] + [(make(50), 0) for _ in range(300)]
    grammar = toxicity.learn_grammar(spark.createDataFrame(rows, "text string, toxic int"))
    assert all(map(grammar.is_insult, "grumpf snorvel wuzzock jirbin plonther kwazzle".split()))
    assert not any(map(grammar.is_insult, "quork vimple zandor yelloth".split()))


@pytest.mark.parametrize("text, patterns", [
    ("He said you are a grumpf. You are a blorg.", {"reported insult": 1, "targeted insult": 1}),
    ("You are not a grumpf. You are not a blorg.", {"negated insult": 2}),
    ("You grumpf!Not a blorg;a tree\nblorg", {"targeted insult": 1, "negated insult": 1, "insult": 1}),
])
def test_neighbouring_clauses_are_read_apart(text, patterns):
    # Made-up sentences; "grumpf" and "blorg" stand for insults.
    grammar = toxicity.Grammar(insults={"grumpf", "blorg"})
    assert grammar.patterns(text, grammar.finder()) == patterns


def test_stages_take_empty_and_odd_tables(spark, docs, empty, tmp_path):
    spark.createDataFrame([("i", "a b c")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for table in (empty, docs):
        for name, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, str(tmp_path))
            assert set(table.columns) >= {"doc_id", "text", "lang", "source"}, name
            table = corpus_pipeline.stored(table, name)


def test_operators_take_empty_tables(empty):
    texts = empty.select("doc_id", "text")
    assert exact_dedup.exact_groups(texts).count() == 0
    assert substring_dedup.cut_repeats(texts).count() == 0
    assert language_model.score_texts(texts, language_model.train(texts)).count() == 0


def test_only_candidate_texts_are_shuffled(spark, scratch):
    # Made-up texts, of which every tenth is looked for; no table but the marks may be broadcast.
    spark.range(1000).selectExpr("CAST(id AS STRING) AS key", "repeat(id, 9) AS text").write.parquet(scratch + "/texts")
    spark.range(0, 1000, 10).selectExpr("CAST(id AS STRING) AS key").write.parquet(scratch + "/keys")
    texts, keys = (spark.read.parquet(f"{scratch}/{name}") for name in ("texts", "keys"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = near_dedup.texts_of(texts, keys)
        lines = found._jdf.queryExecution().executedPlan().toString().splitlines()
        assert sorted(r["text"] for r in found.collect()) == sorted(str(i) * 9 for i in range(0, 1000, 10))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "text:string" in line)
    above = [line for line in lines[:scan] if "Exchange hashpartitioning" in line or "BroadcastHashJoin" in line]
    assert "BroadcastHashJoin" in above[-1]
