"""The corpus operators against brute force, exact round trips and held-out labels.

All texts, credentials and chat turns here are made up for the tests.
"""

import os
import random
import re
import string
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changeflow.llm import chat, encoding, fingerprints, jaccard_join, kdtree, packing, quality, secrets, sentencepieces, suffix_dedup, token_files
from changeflow.llm.components import components
from changeflow.llm.encoding import default_tokenizer, encoder

DOCS = "doc_id long, text string, row int, batch string, id string"
WORDS = "red green blue über naïve 東京 tree house. River, stone! cloud\nlake  x".split(" ")


def corpus(seed: int = 0, n: int = 60) -> list[tuple]:
    """Random texts with copies, near copies, shared passages, nulls, empty texts, repeated rows and ids."""
    rng = random.Random(seed)
    text = lambda k: " ".join(rng.choice(WORDS) + rng.choice(["", "a", "b", str(rng.randrange(50))]) for _ in range(k))
    shared, base = text(60), text(120)
    rows = [(i, text(rng.choice([1, 2, 5, 40, 150]))) for i in range(n)]
    rows += [(n + i, text(30) + shared + text(30)) for i in range(5)]
    for i in range(25):
        words = base.split(" ")
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = "edit" + str(rng.randrange(99))
        rows.append((n + 10 + i, " ".join(words)))
    rows += [(900, None), (901, ""), (902, "  \n "), (None, text(50)), (903, "ab" * 400), (904, text(4000)), rows[3], (rows[4][0], text(9))]
    return [(*r, 1, "x", "y") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("ab .,'\n\t é東 \x1c0s_<|>") | st.characters(codec="utf-8"), max_size=40))
def test_encoding_equals_one_call(text):
    enc = encoder(default_tokenizer())
    texts = [text, "", "a <|endoftext|> b", text + " " + text, "red<|endoftext|>" + text]
    library = Tokenizer.from_file(default_tokenizer())
    assert [np.frombuffer(ids, enc.dtype).tolist() for ids in enc.each(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    enc = encoder(default_tokenizer())
    token_files.write_token_files(docs, f"file://{tmp_path}/a", default_tokenizer())
    read = token_files.read_token_files(spark, f"file://{tmp_path}/a").orderBy("start").collect()
    rows = sorted(((r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""), r) for r in corpus())
    at = 0
    for got, (_, want) in zip(read, rows, strict=True):
        ids = [*np.frombuffer(enc.ids(want[1] or ""), enc.dtype).tolist(), 2]
        assert (got.id, got.start, got.n_tokens, np.frombuffer(got.ids, "<u4").tolist()) == (want[0], at, len(ids), ids)
        at += len(ids)
    assert token_files.write_token_files(empty, f"file://{tmp_path}/b", default_tokenizer()) == []
    assert token_files.read_token_files(spark, f"file://{tmp_path}/b").count() == 0


def _cost(ends, cuts, costs, length):
    return sum(length - (b - a) + costs.get(b, packing.INNER_CUT) for a, b in zip([0, *cuts], cuts))


def test_window_plan_is_the_cheapest():
    rng = random.Random(3)
    for _ in range(200):
        ends = np.cumsum([rng.randrange(1, 14) for _ in range(8)])
        costs = np.array([rng.choice([0, packing.SENTENCE_CUT]) for _ in ends])
        by, total, length = dict(zip(ends.tolist(), costs.tolist())), int(ends[-1]), 10
        best = {0: 0}
        for p in range(1, total + 1):
            best[p] = min(best[q] + length - (p - q) + by.get(p, packing.INNER_CUT) for q in range(max(0, p - length), p))
        cuts = packing.plan_windows(ends, costs, length, last=False)
        assert all(0 < b - a <= length for a, b in zip([0, *cuts], cuts))
        assert _cost(ends, cuts, by, length) == best[cuts[-1]]
        assert packing.plan_windows(ends, costs, length, last=True)[-1] == total


def test_packing_keeps_every_id(spark, docs, empty):
    enc = encoder(default_tokenizer())
    texts = {k: r[1] for k, r in enumerate(corpus())}
    pieces = packing.pack_documents(spark.createDataFrame([*texts.items()], "doc_id long, text string"), default_tokenizer(), length=64).collect()
    windows, found = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
        found.setdefault(p.doc_id, []).append((p.start, p.ids))
    for parts in windows.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert {k: b"".join(i for _, i in sorted(v)) for k, v in found.items()} == {
        k: np.array([*np.frombuffer(enc.ids(t or ""), enc.dtype).tolist(), 0], "<u4").tobytes() for k, t in texts.items()}
    assert packing.pack_documents(docs, default_tokenizer()).where("doc_id is null").count() > 0
    assert packing.pack_documents(empty, default_tokenizer()).count() == 0


def _without_repeats(texts: list[bytes], n: int) -> list[bytes]:
    count: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - n + 1):
            count[t[i:i + n]] = count.get(t[i:i + n], 0) + 1
    kept = []
    for t in texts:
        gone = {j for i in range(len(t) - n + 1) if count[t[i:i + n]] > 1 for j in range(i, i + n)}
        kept.append(bytes(b for j, b in enumerate(t) if j not in gone))
    return kept


def test_repeated_passages_against_brute_force(docs, empty, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BATCH_BYTES", 20_000)  # several batches
    found = suffix_dedup.find_repeated_passages(docs, 130).collect()
    texts = [(r[1] or "").encode() for r in corpus()]
    want = sorted((len(t), k) for t, k in zip(texts, _without_repeats(texts, 130), strict=True))
    assert sorted((r.n_bytes, bytes(r.kept)) for r in found) == want
    assert all(r.n_removed == r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans) for r in found)
    assert found[0].batch == "x" and found[0].id == "y"
    assert suffix_dedup.find_repeated_passages(empty, 130).count() == 0


def _classes_of_all_pairs(texts: list[str | None], percent: int, words: int) -> dict[int, tuple[int, int]]:
    def grams(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets = [grams(t) for t in texts]
    root = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                root = [min(root[a], root[b]) if v in (root[a], root[b]) else v for v in root]
    return {k: (len(x), root[k]) for k, x in enumerate(sets)}


def _found_classes(spark, texts, percent, words):
    numbered = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    return {r.id: (r.grams, r.class_id) for r in jaccard_join.similarity_classes(numbered, words, percent).collect()}


@pytest.mark.parametrize("percent,words,block", [(90, 3, 4096), (80, 5, 4096), (60, 2, 4)])
def test_similarity_classes_against_all_pairs(docs, empty, monkeypatch, percent, words, block):
    monkeypatch.setattr(jaccard_join, "BATCH_BYTES", 20_000)
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    texts = [r[1] for r in corpus()]
    assert _found_classes(docs.sparkSession, texts, percent, words) == _classes_of_all_pairs(texts, percent, words)
    if block == 4:
        assert jaccard_join.similarity_classes(docs).count() == docs.count()  # null and repeated ids
        assert jaccard_join.similarity_classes(empty).count() == 0


def test_similar_long_texts_around_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)  # blocks of one tile meet
    rng, texts = random.Random(5), []
    base = [f"w{rng.randrange(9999)}" for _ in range(900)]
    for k in range(70):
        words = base[:rng.choice([600, 900])]
        for _ in range(rng.choice([2, 10, 18, 22, 26, 40])):
            words[rng.randrange(len(words))] = f"edit{k}-{rng.randrange(99)}"
        texts.append(" ".join(words))
    want = _classes_of_all_pairs(texts, 80, 5)
    assert len({c for _, c in want.values()}) > 5
    assert _found_classes(spark, texts, 80, 5) == want


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 400), (None, 3), (7, 7)]
    found = dict(tuple(r) for r in components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect())
    assert found == {**{i: 0 for i in range(1, 201)}, 500: 400}


def test_fingerprints_estimate_and_merge(spark, docs, empty):
    df = docs.select("doc_id", "text", "row")
    rows = fingerprints.add_fingerprints(df, {"fingerprint": "text"}, {"same": ("fingerprint", "fingerprint")}).collect()
    assert all(r.same == 1.0 for r in rows) and {r.fingerprint for r in rows if r.doc_id in (900, 901, 902)} == {""}
    one = fingerprints.merge_fingerprints(spark.createDataFrame(rows), ["row"]).collect()
    assert len(one) == 1
    everything = np.unique(np.concatenate([fingerprints.from_text(r.fingerprint) for r in rows]))[:256]
    assert np.array_equal(fingerprints.from_text(one[0].fingerprint), everything)
    grams = np.random.default_rng(1).integers(0, 2**63, 9000, np.uint64) * np.uint64(2)
    a, b = (fingerprints.sketch(g, 1024) for g in (grams[:6000], grams[3000:]))
    assert abs(fingerprints.resemblance(a, b, 1024) - 1 / 3) < 0.06
    assert abs(fingerprints.containment(a, b, 1024) - 1 / 2) < 0.08
    assert abs(fingerprints.distinct(a, 1024) / 6000 - 1) < 0.12
    assert fingerprints.add_fingerprints(empty, {"f": "text"}).count() == 0
    with pytest.raises(ValueError):
        fingerprints.add_fingerprints(docs, {"row": "text"})


def test_secrets_are_found_and_masked(spark, docs, empty):
    token = "q7Rt2Zk9Lm4Xw8Vb1Nc6"  # made up
    rows = [(1, f"é my PassWord = 'abcdefgh1' and token: short; AKIA{'A1' * 8}"), (2, "f" * 32 + " " + "e" * 31), (3, f"credential {token} end"),
            (4, f"list {token} credential {token} end"), (5, None), (6, ""), (7, "secret: token: abcdefghijk")]
    found = {r.doc_id: r for r in secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    kinds = {k: [(s.kind, rows[k - 1][1][s.start:s.end]) for s in r.secrets] for k, r in found.items()}
    assert kinds == {1: [("assign", "PassWord = 'abcdefgh1"), ("access", "AKIA" + "A1" * 8)], 2: [("hex", "f" * 32)], 3: [("novel", token)],
                     4: [("novel", token)] * 2, 5: [], 6: [], 7: []}
    assert found[4].redacted == "list [secret] credential [secret] end"
    assert found[3].redacted == "credential [secret] end" and found[5].redacted is None
    assert secrets.scan_secrets(docs).count() == docs.count() and secrets.scan_secrets(empty).count() == 0


def test_every_copy_of_a_secret_is_found():
    key, digest = "q7Rt2Zk9Lm4Xw8Vb1Nc6", "0123456789abcdef" * 2  # made up
    masked = lambda text: secrets.redact(text, secrets.find_spans(text), "*")
    assert masked(f"credential {key}, credential {key}, x{key}y {key}{key}") == "credential *, credential *, x*y **"
    assert masked("user hunter2hunter2 has password: hunter2hunter2. Not hunter2.") == "user * has * Not hunter2."
    assert masked("token=qxzvkjwq, qxzvkjwq, qxzvkjwqs") == "*, *, qxzvkjwqs"
    assert masked("password=password and the password") == "* and the password"
    assert masked(f"{digest} AKIA{'B2' * 8} {digest[:20]} xAKIA{'B2' * 8}") == f"* * {digest[:20]} x*"
    assert masked("password: ........ and then ........") == "* and then ........"


@pytest.mark.parametrize("alphabet", ["0123456789ABCDEF", string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/"])
def test_random_strings_of_any_length_are_secrets(alphabet):
    rng = random.Random(6)
    for length in (64, 128, 512, 1024, 6000):
        keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(20)]  # made up
        assert sum(secrets.find_spans(f"credential {k} end") == [(11, 3, 11 + length)] for k in keys) >= 19
    assert secrets.find_spans("credential " + "Ab1" * 500) == []


def test_keys_with_joints_are_whole_and_names_are_none():
    rng = random.Random(7)
    letters = string.ascii_letters + string.digits
    for alphabet, length in ((letters, 16), (letters + "-_", 22), (letters + "-_", 43), (string.ascii_letters, 60)):
        keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(200)]  # made up
        assert sum(secrets.find_spans(f"credential {k} end") == [(11, 3, 11 + length)] for k in keys) >= 198
    for name in ("user-access-configuration-2024", "https://www.example.com/authentication/session-version-12", "private_key_environment_name_2", "ApplicationAuthorizationSession"):
        assert secrets.find_spans(f"credential {name} end") == []


def test_nearest_vectors_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(kdtree, "SHARD_ROWS", 150)
    monkeypatch.setattr(kdtree, "BLOCK_ROWS", 40)
    monkeypatch.setattr(kdtree, "LEAF", 8)
    vectors = np.random.default_rng(5).integers(-3, 4, (500, 3))  # many ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    df = spark.createDataFrame([*rows, (None, [1, 1, 1], "x"), (999, None, "x")], "id long, vector array<long>, shard string")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in kdtree.top_inner_products(df, df.where("id % 7 = 0"), 5).collect()}
    want = {}
    for q in range(0, 500, 7):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert found == want
    few = df.where("id < 3")
    assert kdtree.top_inner_products(few, few, 5).count() == 6 and kdtree.top_inner_products(df.limit(0), few, 5).count() == 0


def test_chat_windows_read_back(spark):
    rng = random.Random(2)
    bits = ["<|end|>", "<|user|>", "\\", "[INST]", "</s>", "<", "hello ", "é", "\\<", "\n", "|>"]  # made-up turns with control strings
    turns = [(c, t, "system" if t == 0 and c % 2 else rng.choice(["user", "assistant"]), "".join(rng.choices(bits, k=rng.randrange(60)))) for c in range(8) for t in range(c * 4)]
    turns += [(None, 0, None, None), (50, None, "assistant", None), turns[30]]
    df = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, window int")
    windows = chat.chat_windows(df, budget=200, history=30)
    read = {}
    for w in chat.read_turns(windows).orderBy("conv_id", "window").collect():
        read.setdefault(w.conv_id, []).append(w)
    key = lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")
    for conv in {t[0] for t in turns}:
        own = [(t[2] or "", t[3] or "") for t in sorted((t for t in turns if t[0] == conv), key=key)]
        assert [tuple(t) for w in read[conv] for t in w.turns] == own
        assert [t for w in read[conv] for t in w.learnt] == [t for r, t in own if r == "assistant"]
        if conv and conv % 2:
            assert all(w.formatted.startswith("<|system|>") for w in read[conv])
    assert any(w.repeated_turns > 1 for ws in read.values() for w in ws)
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_chat_windows_are_full(spark, monkeypatch):
    rng = random.Random(8)
    sizes = {1: [300, 1500], 2: [40, 2000, 40], 3: [rng.choice([10, 60, 300, 900]) for _ in range(300)], 4: [100] * 20}
    turns = [(c, t, ["user", "assistant"][t % 2], "x" * (4 * n - 16)) for c, ns in sizes.items() for t, n in enumerate(ns)]  # made up
    turns += [(4, -1, "system", "x" * 32)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")

    def windows():
        found = {}
        for w in chat.chat_windows(df).orderBy("conv_id", "window").collect():
            own = [len(p.split("|>")[1]) // 4 + 4 for p in w.formatted.split("<|end|>")[:-1]]
            assert sum(own) <= 2048 or len(own) == w.repeated_turns + 1
            found.setdefault(w.conv_id, []).append((own, w.repeated_turns))
        assert all([n for own, again in found[c] for n in own[again:]] == ns for c, ns in sizes.items() if c < 4)
        return found

    found = windows()
    assert found[1] == [([300, 1500], 0)] and len(found[4]) == 1
    for (own, _), (more, again) in zip(found[3], found[3][1:], strict=False):
        assert sum(own) + more[again] > 2048  # the next turn did not fit
    monkeypatch.setattr(chat, "PART", 2)
    assert len(windows()[3]) > len(found[3])


def test_pieces_across_chunks(spark, docs, empty, monkeypatch):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    enc = sentencepieces.pieces(model)
    score = lambda ids: sum(enc.scores.get(enc.text.get(i, ""), 0) for i in np.frombuffer(ids, "<u4").tolist())
    rng = random.Random(4)
    for n in range(20):
        text = " " + "".join(rng.choices(["the", "ing", "a", "é", "漢", "▁", *[" "] * (n % 2)], k=150))
        size = 40
        bounds = range(0, len(text), size)
        matrices = [enc.transfer(text[k:k + size + enc.reach - 1], min(size, len(text) - k)) for k in bounds]
        states = sentencepieces.best_states(matrices)
        ids = b"".join(enc.encode(text[k + a:min(k + size, len(text)) + b]) for k, a, b in zip(bounds, states, states[1:], strict=False))
        assert enc.decode(np.frombuffer(ids, "<u4")) == text[1:]
        assert score(ids) == pytest.approx(score(enc.encode(text)))
    decoded = sentencepieces.decode_pieces(sentencepieces.encode_pieces(docs, model), model).collect()
    assert sorted(r.text for r in decoded) == sorted(r[1] or "" for r in corpus())
    assert sentencepieces.encode_pieces(empty, model).count() == 0


def test_toxic_sites_weigh_on_their_documents(spark):
    # made-up texts: in a model of one telling word, "vile" leaves a doubt
    form = np.zeros((len(quality.Model(np.array([2**63 - 1]), np.zeros((1, 2)), np.zeros(0)).evidence(pa.array([""]))[0]), 2))
    form[-2:] = [[0, 1], [-9, -5]]
    hashes = np.sort(np.concatenate(quality.features(pa.array(["vile awful"]))[0]))
    weights = np.where(hashes == quality.features(pa.array(["vile"]))[0][0][0], 4.5, 9.0)
    model = quality.Model(np.append(hashes, 2**63 - 1), np.column_stack([np.zeros(3), np.append(weights, 0)]), form)
    rows = [("bad", "awful")] * 300 + [("good", "nice")] * 900 + [("bad", "vile"), ("good", "vile")]
    scored = quality.score_documents(spark.createDataFrame(rows, "host string, text string"), model, "host", F.lit("x"))
    assert {r.host: r.verdict.keep for r in scored.where("text = 'vile'").collect()} == {"bad": False, "good": True}


def test_quality_on_held_out_labels(spark, data_root, docs, empty):
    base = os.path.join(data_root, "sf0.1")
    table, labels = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")
    model = quality.fit(table, labels.where("doc_id % 2 = 0"))
    scored = quality.score_documents(table, model).select("doc_id", "verdict.junk", F.col("verdict.toxic").alias("harm"), "verdict.keep").join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert ((scored.junk > 0.5) == (scored.quality == 0)).mean() > 0.97
    clean = scored[(scored.quality == 1) & (scored.toxic == 0)]
    assert clean.keep.mean() > 0.96
    assert (scored[scored.toxic == 1].harm > 0.5).mean() > 0.75
    assert quality.score_documents(docs, model, "batch", "id").count() == docs.count()
    nothing = quality.fit(empty, labels.limit(0))
    assert quality.score_documents(docs, nothing, "batch", "id").where("verdict.keep").count() == docs.count()
    assert quality.score_documents(empty, nothing, "batch", "id").count() == 0


def test_words_of_letters_skip_the_search_for_word_boundaries():
    enc = encoder(default_tokenizer())
    text = "plain words naïve Größe слово 漢字 a1 don't end. tail"
    assert enc.words is not None
    assert np.frombuffer(enc.ids(text), enc.dtype).tolist() == enc.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_are_encoded_once_wherever_they_stand():
    enc = encoding.Encoder(default_tokenizer())
    enc.ids("river stone, river.\nStone river")
    assert set(enc.known) == {"\0river", "river", "stone", "\0Stone", "\0,", "\0.", "\0\n"}


def test_encoding_with_a_full_cache(monkeypatch):
    monkeypatch.setattr(encoding, "CACHE_CHARS", 40)
    monkeypatch.setattr(encoding, "TOGETHER_CHARS", 30)
    enc = encoding.Encoder(default_tokenizer())
    texts = [r[1] or "" for r in corpus()[:40]]
    found = [np.frombuffer(ids, enc.dtype).tolist() for ids in enc.each(texts)]
    assert found == [enc.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(enc.known) < len(set(" ".join(texts).split()))


def test_removing_repeats_takes_bounded_memory():
    texts = pa.array(["".join(random.Random(7).choices(string.ascii_lowercase + " ", k=1 << 20))])
    suffix_dedup._Suffixes(texts, 200).sparse()  # tables that stay are made once
    tracemalloc.start()
    suffix_dedup._Suffixes(texts, 200).sparse()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 46 << 20  # bytes for each of the text


@pytest.mark.parametrize("work", [lambda t: suffix_dedup._Suffixes(t, 200), lambda t: jaccard_join._Sets(t, 5, jaccard_join.Bands(80)), quality.features])
def test_words_make_room_for_other_work(work):
    enc = encoder(default_tokenizer())
    ids = enc.ids("river stone")
    assert enc.known
    work(pa.array(["some other text"]))
    assert not enc.known
    assert enc.ids("river stone") == ids
