"""The corpus operators against brute force, on rows made up for these tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedloom.llm import chat, decontaminate, fingerprints, language, mixing, near_dedup, passages, run_index, tokens, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, repeats string, found string, doc string"


def _texts() -> list[str | None]:
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    words = lambda n: " ".join(draw.choices(vocabulary, k=n))
    shared = words(70)
    base = words(200)
    texts = [words(draw.randint(1, 150)) for _ in range(30)]
    texts += [f"{words(9)}\n{shared}\t{words(12)}" for _ in range(6)]
    texts += [base, base, base + " end", base.replace("a", "A"), "x " * 300, "y" * 500, "", " \n ", None, None, "ab", "ab"]
    return texts + [words(20_000) + " " + shared]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Three columns carry names that the operators use themselves."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", len(t or ""), "mine", "mine", "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def _covered(sequences, window, same_document):
    seen, result = set(), []
    for sequence in sequences:
        hit, own = np.zeros(len(sequence), bool), []
        for i in range(len(sequence) - window + 1):
            part = tuple(sequence[i : i + window])
            if part in seen:
                hit[i : i + window] = True
            (seen.add if same_document else own.append)(part)
        seen.update(own)
        result.append(np.flatnonzero(hit).tolist())
    return result


def _ranges(spans):
    return sorted({i for s in spans or [] for i in range(s["start"], s["end"])})


def test_repeated_strings(docs, texts):
    want = _covered([(t or "").encode() for t in texts], 100, True)
    got = {r.doc_id: _ranges(r.repeats) for r in run_index.repeated_strings(docs).collect()}
    assert got == dict(enumerate(want)) and sum(map(len, want)) > 1000


def test_repeated_passages(docs, texts):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    want = _covered(split, 13, False)
    got = {r.doc_id: r.rest for r in passages.without_passages(docs).collect()}
    for i, hit in enumerate(want):
        kept = [w for j, w in enumerate(split[i]) if j not in set(hit)]
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(split[i]), len(hit), " ".join(kept))
        assert (got[i].text or "").split() == kept and (got[i].text is None) == (texts[i] is None)


def test_wide_groups_are_split(docs, texts, monkeypatch):
    """With a bound of one run per anchor, every window travels alone."""
    from feedloom.llm import repeats

    monkeypatch.setattr(repeats, "GROUP_RUNS", 1)
    want = _covered([(t or "").encode() for t in texts], 100, True)
    got = {r.doc_id: _ranges(r.repeats) for r in run_index.repeated_strings(docs).collect()}
    assert got == dict(enumerate(want))


def test_near_duplicates(docs, texts):
    sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}


def test_large_group_of_edited_copies(spark, monkeypatch):
    """Copies that only another edited copy links with the group are found, across blocks of a bucket."""
    monkeypatch.setattr(near_dedup, "LEADERS", 1)
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 40)
    draw = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    copies = []
    for _ in range(250):
        copy = list(base)
        for place in draw.sample(range(150), draw.randint(2, 9)):
            copy[place] = draw.choice("abc")
        copies.append(copy)
    sets = [{tuple(c[i : i + 3]) for i in range(148)} for c in copies]
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(copies)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, shingle_words=3, percent=85).collect()}
    assert got == dict(enumerate(component))


@pytest.mark.parametrize("size", [1, 100, 40_000])
def test_bitmaps_never_differ_more_than_their_sets(size):
    draw = np.random.default_rng(size)
    a = np.unique(draw.integers(0, 2**63, size).astype(np.uint64))
    b = np.unique(np.r_[a[size // 10 :], draw.integers(0, 2**63, size // 5).astype(np.uint64)])
    bits = [near_dedup.parity_bits(a), near_dedup.parity_bits(b)]
    least = min(map(len, bits))
    differ = np.bitwise_count(near_dedup._folded(bits[0], least) ^ near_dedup._folded(bits[1], least)).sum(dtype=np.int64)
    assert differ <= len(np.setxor1d(a, b))


@pytest.mark.parametrize("block_bytes", [16_000_000, 200])
def test_benchmark_passages(spark, docs, texts, block_bytes):
    items = [(1, texts[0]), (2, " ".join(texts[31].split()[20:40]).upper().replace("É", "é")), (3, "ab"), (4, None), (None, "ab"), (None, " ".join(texts[3].split()[:12])), (5, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    for row in decontaminate.find_passages(docs, benchmark, block_bytes=block_bytes).collect():
        words, hit, held = split(row.text), set(), set()
        for item, text in items:
            sought = split(text)
            n = min(10, len(sought))
            for i in range(len(sought) - n + 1 if n else 0):
                for j in range(len(words) - n + 1):
                    if words[j : j + n] == sought[i : i + n]:
                        hit.update(range(j, j + n))
                        held |= {str(item)} if item else set()
        found = {i for a, b in zip(row.found.hit_starts, row.found.hit_ends) for i in range(a, b)}
        assert (row.found.n_words, found, row.found["items"]) == (len(words), hit, sorted(held))
        assert split(row.found.clean_text) == [w for i, w in enumerate(words) if i not in hit]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert run_index.repeated_strings(none).count() == passages.without_passages(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == mixing.sampling_rates(none).count() == 0
    model = toxicity.fit_toxicity(none.withColumn("toxic", F.lit(1)))
    assert {r.score < 0.5 for r in toxicity.score_toxicity(docs, model).collect()} == {True}
    assert {r.lang_pred for r in language.predict_language(docs, language.fit_language(none)).collect()} == {"und"}


def test_toxicity_of_unseen_spellings(spark):
    draw = random.Random(1)
    plain = lambda: " ".join("".join(draw.choices("aeiostrn", k=5)) for _ in range(60))
    rows = [(f"{plain()} {draw.choice(['grumblesnout', 'grumblesnouts', 'grumblesnouty'])} {plain()}", 1) for _ in range(300)]
    rows += [(plain(), 0) for _ in range(600)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    new = [(f"{plain()} grumblesnoot {plain()}", 1) for _ in range(20)] + [(plain(), 0) for _ in range(20)]
    scored = toxicity.score_toxicity(spark.createDataFrame(new, "text string, toxic int"), model).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in scored]) >= 0.9


def test_held_out_toxicity(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    got = toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.sum("predicted"), F.count("*"))
    found = {r[0]: r[1] / r[2] for r in got.collect()}
    assert found[1] > 0.8 and found[0] < 0.015


def test_language(spark):
    draw = random.Random(2)
    made = lambda letters: " ".join("".join(draw.choices(letters, k=4)) for _ in range(80))
    rows = [(made("abcd"), "aa") for _ in range(60)] + [(made("wxyz"), "ww") for _ in range(60)] + [("abcd", None), (None, "aa")]
    network = language.fit_language(spark.createDataFrame(rows, "text string, lang string"))
    new = [(made("abcd"), "aa"), (made("wxyz") * 50, "ww"), ("12 !", "und"), (None, "und"), ("", "und")]
    got = language.predict_language(spark.createDataFrame(new, "text string, lang string"), network).collect()
    assert [r.lang_pred for r in got] == [r.lang for r in got]


def test_many_languages_are_learned_from_all_windows(monkeypatch):
    draw = np.random.default_rng(5)
    alphabets = [draw.choice(np.arange(97, 123, dtype=np.uint8), 6, replace=False) for _ in range(40)]
    made = lambda n: np.concatenate([draw.choice(a, (n, language.WINDOW)) for a in alphabets])
    names = lambda n: np.repeat([f"l{i:02}" for i in range(40)], n)
    seen, pooled = [], language.ByteNetwork.pooled
    monkeypatch.setattr(language.ByteNetwork, "pooled", lambda self, windows: seen.append(len(windows)) or pooled(self, windows))
    network = language.fit(made(350), names(350).tolist())
    assert sum(seen) == language.EPOCHS * 40 * 350
    best = network.probabilities(made(10)).argmax(axis=1)
    assert np.mean(np.array(network.languages)[best] == names(10)) > 0.9


def test_long_labelled_texts_are_learned_from(spark):
    draw = random.Random(4)
    made = lambda letters, n: " ".join("".join(draw.choices(letters, k=5)) for _ in range(n))
    rows = [(made("abcd", 80), "aa", 0) for _ in range(60)]
    rows += [(" ".join(made("wxyz", 50) + " grumblesnout" for _ in range(100)), "ww", 1) for _ in range(12)]
    labelled = spark.createDataFrame(rows, "text string, lang string, toxic int")
    new = spark.createDataFrame([(made("abcd", 90), "aa", 0), (made("wxyz", 90) + " grumblesnout", "ww", 1)], "text string, lang string, toxic int")
    got = language.predict_language(new, language.fit_language(labelled)).collect()
    assert [r.lang_pred for r in got] == ["aa", "ww"]
    scored = toxicity.score_toxicity(new, toxicity.fit_toxicity(labelled)).collect()
    assert [int(r.score >= 0.5) for r in scored] == [0, 1]


def test_chat_round_trip_and_rewritten_history(spark):
    turns = [("us\\er\n", "a <|im_end|>\n<\\|x <"), ("assistant", "<|im_start|>"), ("assistant", ""), ("", "|")]
    text, spans, rewritten = chat.locate_turns(turns, chat.chatml)
    assert chat.read_chatml(text) == turns and not rewritten
    assert [chat.unescape(text[a:b]) for _, _, a, b in spans] == [t for _, t in turns]
    last_only = lambda turns: "".join(f"[{r}{'' if i + 1 == len(turns) else '*'}]{t}" for i, (r, t) in enumerate(turns))
    assert chat.locate_turns(turns, last_only)[2] == [1, 2, 3]
    rows = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 0, "user", None), (None, None, None, None)], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [t.role for t in r.turns] for r in chat.format_conversations(rows).collect()}
    assert got == {1: ["user", "user", "assistant"], None: [""]}


def test_warc_round_trip(spark, tmp_path):
    pages = [(3, "u 3", "same"), (1, None, "same"), (2, "u2", None), (4, "u4", ""), (5, "u5", "é" * 90_000), (5, "u5", "é" * 90_000)]
    paths = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    got = sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.read_archives(paths).collect())
    digest = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    long = ("5", "response", None, 180_000, digest("é" * 90_000))
    assert got == [
        ("1", "response", None, 4, digest("same")), ("2", "response", None, 0, digest("")), ("3", "revisit", "1", 4, digest("same")),
        ("4", "revisit", "2", 0, digest("")), long, long,
    ]


def test_damaged_warc():
    """The digest is deliberately wrong, then the file is cut short."""
    made = lambda digest: warc.record("1", "u", b"text", warc.payload_digest(digest), 4, None, "2020-01-01T00:00:00Z")
    good = made(b"text")
    assert [b for _, b in warc.read_records(io.BytesIO(good * 2))] == [b"text"] * 2
    for bad in (made(b"other"), good[:-9]):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(bad)))


def _foreign(kind, block, *fields):
    head = "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", f"Content-Length: {len(block)}", *fields])
    return gzip.compress(f"{head}\r\n\r\n".encode() + block + b"\r\n\r\n")


def test_warc_of_other_writers(spark, tmp_path):
    """Made-up records as crawlers write them: without an address or digest, with digests of the HTTP body, in pieces or cut off."""
    sha1 = warc.payload_digest(b"body text")
    page, http = "WARC-Target-URI: http://a.example/", "content-type: application/http; msgtype=response"
    head = b"HTTP/1.1 200 OK\r\nServer: x\r\n"
    chunks = b"5\r\nbody \r\n4;x=y\r\ntext\r\n0\r\n\r\n"
    chunked = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunks
    records = [
        _foreign("warcinfo", b"software: x\r\n", "Content-Type: application/warc-fields", "WARC-Record-ID: <urn:uuid:1>"),
        _foreign("request", b"GET / HTTP/1.1\r\n\r\n", page, "Content-Type: application/http;\r\n msgtype=request"),
        _foreign("response", head + b"\r\nbody text", page, http, f"WARC-Payload-Digest: sha1:{sha1}"),
        _foreign("response", head + b"\r\nbody text", page, http),
        _foreign("response", chunked, page, http, f"WARC-Payload-Digest: sha1:{sha1}"),
        _foreign("response", chunked, page, http, f"WARC-Payload-Digest: sha256:{hashlib.sha256(chunks).hexdigest()}"),
        _foreign("response", head + b"\r\nbody", page, http, f"WARC-Payload-Digest: sha1:{sha1}", "WARC-Truncated: length"),
        _foreign("revisit", head + b"\r\n", page, http, f"WARC-Payload-Digest: sha1:{sha1}", "WARC-Refers-To: <urn:uuid:3>"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records))
    got = warc.read_archives(spark.createDataFrame([(str(tmp_path / "a.warc.gz"),)], "path string")).collect()
    payloads = [b"software: x\r\n", b"", *[b"body text"] * 4, b"body", None]
    assert [r.payload if r.payload is None else bytes(r.payload) for r in got] == payloads
    assert [r.url for r in got] == [None] + ["http://a.example/"] * 7
    assert got[0].page_id == "urn:uuid:1" and got[7].refers_to == "urn:uuid:3" and got[3].payload_digest == sha1
    with pytest.raises(ValueError, match="wrong digest"):
        list(warc.read_records(io.BytesIO(_foreign("response", head + b"\r\nbody", page, http, f"WARC-Payload-Digest: sha1:{sha1}"))))


def test_entropy_and_fingerprints(texts):
    data = np.frombuffer("".join(t or "" for t in texts).encode()[:3000], np.uint8)
    for i, level in list(enumerate(fingerprints.entropy_levels(data)))[::97]:
        share = np.bincount(data[i : i + 32]) / 32
        assert abs(level - 200 * -(share[share > 0] * np.log2(share[share > 0])).sum()) <= 1
    rarity = np.arange(fingerprints.LEVELS + 1)
    a, b = " ".join(texts[:20]), " ".join(texts[20:30])
    prints = fingerprints.fingerprint(pa.array([a, a, a[: len(a) // 2] + b, b, None, "", "short"]), rarity)
    assert prints[0] == prints[1] and prints[4] == prints[5] == "" and prints[6]
    assert fingerprints.likeness(prints[0], prints[2]) > 0.3 > fingerprints.likeness(prints[0], prints[3]) + 0.1


def test_mixture_meets_its_targets(spark):
    cells = [("a", "x", 900), ("a", "y", 50), ("b", "x", 30), ("b", "y", 20)]
    cells = spark.createDataFrame(cells, "source string, lang string, tokens long")
    table = lambda *rows: spark.createDataFrame(rows, "value string, share double")
    raked = mixing.rake(cells, {"source": table(("a", 0.5), ("b", 0.5)), "lang": table(("x", 0.7), ("y", 0.3))}).collect()
    for margin, value, share in (("source", "a", 0.5), ("source", "b", 0.5), ("lang", "x", 0.7), ("lang", "y", 0.3)):
        assert abs(sum(r.weight for r in raked if r[margin] == value) - share) < 0.002


def test_sampling(docs, texts):
    got = mixing.sampling_rates(docs).collect()
    assert len(got) == len(texts) and max(r.probability for r in got) == 1.0
    assert all(r.tokens == len((texts[r.doc_id] or "").split()) for r in got)
    assert not any(r.sampled for r in got if not r.tokens)


def test_given_targets_and_topics(spark):
    rows = [(i, "word " * 20, "en" if i % 4 else "de", f"s{i % 3}") for i in range(1200)] + [(None, "no id", "en", "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    half = spark.createDataFrame([("en", 0.5), ("de", 0.5)], "value string, share double")
    topic = F.when(F.col("doc_id") % 5 < 2, "even").when(F.col("doc_id").isNotNull(), "odd")
    got = mixing.with_sampling(docs, kept=0.3, targets={"lang": half}, topic=topic).collect()
    assert len(got) == len(rows)
    expected = {lang: sum(r.sampling.tokens * r.sampling.probability for r in got if r.lang == lang) for lang in ("en", "de")}
    assert abs(expected["en"] / expected["de"] - 1) < 0.01
    assert {(r.sampling.topic, r.lang) for r in got if r.doc_id is None} == {(mixing.NONE, "en")}


def test_rare_cell_leaves_the_sample_its_size(spark):
    rows = [(i, "word " * 50, "en" if i % 4 else "de", f"s{i % 3}") for i in range(600)]
    rare = (600, "five words of another kind", "xx", "new")
    for docs in (rows, [*rows, rare]):
        rates = mixing.sampling_rates(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string"), kept=0.4).cache()
        got = rates.collect()
        total = sum(r.tokens for r in got)
        assert abs(sum(r.tokens * r.probability for r in got) / total - 0.4) < 1e-6
        assert abs(sum(r.tokens for r in got if r.sampled) / total - 0.4) < 0.08
    assert [r.probability for r in got if r.doc_id == 600] == [1.0]
    shares = {(r.margin, r.value): r for r in mixing.achieved_shares(rates).collect()}
    german = sum(r.tokens * r.probability for r in got if r.lang == "de") / sum(r.tokens * r.probability for r in got)
    assert abs(shares["lang", "de"].expected - german) < 1e-9 and shares["lang", "de"].present < german
    assert len(shares) == 3 + 4 + 1


def test_token_hashes_ignore_their_place():
    column = pa.array(["one two", None, "two one two"])
    words = tokens.Words(*tokens.utf8(column), tokens.word_bytes(tokens.SPACES))
    one, two = words.hashes[:2]
    assert words.hashes.tolist() == [one, two, two, one, two] and words.rows.tolist() == [0, 2, 2, 5]
