"""Corpus jobs against brute-force versions, on small rows that include odd ones."""

import gzip
import hashlib
import os
import re
import time
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from beatwise.llm import block_search, exact_dedup, language_id, mixing, near_dedup, ngram_scores, packing, personal_data, url_filter, vector_search, warc

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
SCHEMA = "doc_id long, text string, lang string, source string, row string, label string"


def words(seed, n):
    return list(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    base = words(0, 200)
    found = [(i, " ".join(words(i, 5 + 7 * i)), "en", f"s{i % 3}") for i in range(40)]
    found += [(100 + i, " ".join(base[: 200 - i]), "en", "s0") for i in range(0, 60, 3)]
    found += [(200, None, None, None), (201, "", "en", "s1"), (202, " \t\n", None, "s1"), (203, "one", "en", ""), (204, "ONE ", "en", "s2")]
    found += [(205, " ".join(words(9, 9000)), "en", "s0"), (206, "12 34", "en", "s0"), (39, found[39][1], "en", "s0"), (None, "no id", "en", "s1")]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_keeps_every_token(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    found = packing.pack_documents(docs).toPandas()
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at : at + 4096]
            expected.append((-1 if doc_id is None else doc_id, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(expected) == sorted(map(tuple, found[columns].fillna(-1).astype(int).values.tolist()))
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 4096
    assert found.sequence_id.nunique() == -(-found.length.sum() // 4096)


def test_plan_fills_gaps_with_up_to_three_lengths():
    plans = packing.plan_sequences({70: 3, 10: 9, 60: 1, 25: 1, 15: 1}, 100)
    assert sum(n for n, _ in plans) == 4
    used = Counter()
    for n, content in plans:
        assert sum(length * each for length, each in content.items()) <= 100
        used.update({length: n * each for length, each in content.items()})
    assert used == {70: 3, 10: 9, 60: 1, 25: 1, 15: 1}


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    found = exact_dedup.find_copies(docs, fan_in=2).collect()
    assert len(found) == len(rows)
    assert sum(r["kept"] for r in found) == len(groups)
    expected = {(x[3], min(g)[3], len(g)) for g in groups.values() for x in g}
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in found} == expected
    assert exact_dedup.drop_copies(docs).count() == len(groups)


def test_exact_copies_go_where_texts_share_an_id(spark):
    rows = [(5, "a"), (5, "b"), (3, "b"), (7, "c d"), (7, "cd"), (None, "e"), (None, "f"), (9, "f")]
    left = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in left} == {(5, "a"), (3, "b"), (7, "c d"), (None, "e"), (9, "f")} and len(left) == 5


def test_near_copies_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 600)
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 4)
    base, rng = words(1, 150), np.random.default_rng(2)
    texts = {i: " ".join(w if rng.random() > i % 12 / 150 else "changed" for w in base) for i in range(90)}
    texts |= {200: None, 201: "", 202: "two words", 203: "Two  words", 204: " ".join(words(5, 80))}
    sets = {i: near_dedup.shingles(x) for i, x in texts.items()}
    part = {i: i for i in texts}
    for i in texts:
        for j in texts:
            common = len(np.intersect1d(sets[i], sets[j]))
            if i < j and common and 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common) and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = {k: low if v == high else v for k, v in part.items()}
    found = near_dedup.near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == part
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) and r["n_shingles"] == len(sets[r["doc_id"]]) for r in found)


@pytest.mark.parametrize("crowd", [1024, 5])
def test_a_common_line_makes_no_candidates(spark, monkeypatch, crowd):
    compared, confirmed = [], near_dedup._confirmed
    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    monkeypatch.setattr(near_dedup, "_confirmed", lambda sets: compared.append(sets.count()) or confirmed(sets))
    line, own = words(1, 24), {i: [f"{w}{i}" for w in words(i, 20)] for i in range(2, 60)}
    texts = {i: " ".join([*own[i], *line]) for i in own} | {100 + i: " ".join([*own[i], *line, "end"]) for i in range(2, 8)}
    found = near_dedup.near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - 100 if i > 100 else i for i in texts}
    assert 12 <= compared[0] < 20


def test_a_large_group_needs_few_edges(spark):
    rng = np.random.default_rng(3)
    bands = [[100 * i + int(rng.integers(3)) for i in range(32)] for _ in range(200)]
    nodes = spark.createDataFrame([(i, b, bytearray(128)) for i, b in enumerate(bands)], "node long, bands array<long>, signature binary")
    edges = near_dedup.candidates(nodes)
    assert {r["label"] for r in near_dedup.connected_components(edges).collect()} == {0}
    assert edges.count() < 300


def test_packing_remembers_a_bounded_number_of_words(monkeypatch):
    encoder = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    monkeypatch.setattr(encoder, "_tokenize", lambda words: [bytes(4)] * len(words))
    texts = (" ".join(map(str, range(at, at + 10_000))) for at in range(10**6, 10**6 + 800_000, 10_000))
    assert max(encoder.known.nbytes for _ in encoder.encode(texts)) < 8_000_000


@pytest.mark.parametrize("crowd", [1024, 50])
def test_a_large_group_is_compared_once_per_pivot(spark, monkeypatch, crowd):
    made, alike_members = spark.sparkContext.accumulator(0), near_dedup._alike_members

    def counted(batches):
        for edges in alike_members(batches):
            made.add(edges.num_rows)
            yield edges

    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    monkeypatch.setattr(near_dedup, "_alike_members", counted)
    rng = np.random.default_rng(5)
    # Bands made up for the test: each document has two thirds of those of the first one.
    bands = [[100 * i + (k if k and rng.integers(3) == 0 else 0) * 10_000 for i in range(32)] for k in range(200)]
    nodes = spark.createDataFrame([(k, b, bytearray(128)) for k, b in enumerate(bands)], "node long, bands array<long>, signature binary")
    edges = near_dedup.candidates(nodes)
    assert {r["label"] for r in near_dedup.connected_components(edges).collect()} == {0}
    assert made.value < 1000


def test_a_crowded_group_is_not_spread_over_pairs_of_bands(spark, monkeypatch):
    made, shared = [], near_dedup._shared
    monkeypatch.setattr(near_dedup, "CROWD", 50)
    monkeypatch.setattr(near_dedup, "_shared", lambda keys: made.append(shared(keys)) or made[-1])
    rng = np.random.default_rng(7)
    # Bands made up for the test: each document has most of those of the first one.
    bands = [[100 * i + (k if k and rng.integers(5) == 0 else 0) * 10_000 for i in range(32)] for k in range(200)]
    nodes = spark.createDataFrame([(k, b, bytearray(128)) for k, b in enumerate(bands)], "node long, bands array<long>, signature binary")
    edges = near_dedup.candidates(nodes)
    assert {r["label"] for r in near_dedup.connected_components(edges).collect()} == {0}
    assert sum(rows.count() for rows in made) < 32 * 200


def test_languages_are_predicted_once(spark, capsys):
    rows = [(i, f"{w} " * 20, lang) for i, (w, lang) in enumerate([("the house", "en"), ("das Haus", "de"), ("the mouse", None)])]
    language_id.name_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_near_copies_without_an_id(spark):
    base, other = words(1, 150), words(2, 150)
    texts = [(None, base), (7, base), (8, [*base, "one"]), (None, [*base, "two"]), (None, other), (None, [*other, "three"])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string").coalesce(1)
    found = near_dedup.near_copies(docs).collect()
    assert Counter(r["component_id"] for r in found) == {7: 4, None: 2}
    assert sorted(r["doc_id"] or 0 for r in found if r["kept"]) == [0, 7]
    assert sorted(r["doc_id"] or 0 for r in near_dedup.drop_near_copies(docs).collect()) == [0, 7]


def test_mix_meets_targets_and_repeats(docs):
    found = mixing.mix_sources(docs).toPandas().sort_values(["doc_id", "size"], ignore_index=True)
    again = mixing.mix_sources(docs.repartition(2)).toPandas().sort_values(["doc_id", "size"], ignore_index=True)
    assert found.taken.tolist() == again.taken.tolist()
    assert (found.taken <= 3 * found["size"]).all()
    assert mixing.share_targets([("a", 10), ("b", 100), (None, 0)]) == {None: 0.0, "a": 30.0, "b": 80.0}


def test_mix_takes_words_close_to_the_targets(spark):
    sizes = np.random.default_rng(4).integers(1, 60, 1500)
    rows = [(i, " ".join(["w"] * int(n)), "abc"[i % 7 % 3]) for i, n in enumerate(sizes)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    for size, group in found.groupby("source_size"):
        assert group.taken.sum() == pytest.approx(group.target.iloc[0], abs=60), size


def test_pipeline_takes_odd_rows_through_all_stages(spark, tmp_path, rows):
    """Rows with nulls, repeats and columns whose names the stages use themselves."""
    more = "copies long, copy string, score string, lang_pred string, doc string, kept_id long, cluster string"
    folder, whole = str(tmp_path), [*rows, rows[3], rows[3], (300, rows[20][1], None, "s1")]
    docs = spark.createDataFrame([(*r, "x", "y", 1, "c", "s", "p", "d", 2, None) for r in whole], f"{SCHEMA}, {more}")
    docs.write.parquet(f"{folder}/documents.parquet")
    stage = docs
    for name, function in corpus_pipeline.STAGES[:-1]:
        stage = function(spark, stage, folder).checkpoint()
        assert stage.columns == docs.columns, name
        if name == "exact deduplication":
            squeezed = ["".join(r["text"].split()) for r in stage.collect()]
            assert len(squeezed) == len(set(squeezed)) == len({"".join((t or "").split()) for _, t, *_ in whole if re.search("[a-zA-Z]", t or "")})
        if name == "near deduplication":
            assert len([r for r in stage.collect() if (r["doc_id"] or 0) in range(100, 160)]) < 20
    packed = corpus_pipeline.run(spark, folder)
    taken = Counter(r["doc_id"] for r in stage.collect())
    assert Counter(r["doc_id"] for r in packed.where("piece = 0").collect()) == taken
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_languages(spark):
    english, german = "the cat and the dog with this thing", "der Hund und die Katze mit dem Ding"
    train = [(i, " ".join(np.random.default_rng(i).permutation(t.split())), lang) for i, (t, lang) in enumerate([(english, "en"), (german, "de")] * 20)]
    model = language_id.train_languages(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    rows = [(1, "the dog and this"), (2, "die Katze und der"), (3, None), (4, "12 !"), (5, ""), (6, "½ ² ①")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select("doc_id", language_id.predict_languages(F.col("text"), model, spark)["lang_pred"])
    assert dict(map(tuple, found.collect())) == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "und"}


def test_missing_languages_are_filled_in_and_stated_ones_stay(spark):
    english, german = "the cat and the dog with this thing", "der Hund und die Katze mit dem Ding"
    rows = [(i, t, lang, i, "x") for i, (t, lang) in enumerate([(english, "en"), (german, "de")] * 20)]
    rows += [(100, "the dog and this", None, 1, "y"), (101, "die Katze und der", "und", 2, "y"), (102, german, "en", 3, "y"), (103, "12 ½", "en", 4, "y"), (104, None, "en", 5, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score long, lang_pred string")
    found = language_id.name_languages(docs)
    assert found.columns == docs.columns
    assert [tuple(r) for r in found.where("doc_id >= 100").orderBy("doc_id").select("doc_id", "lang", "score", "lang_pred").collect()] == [
        (100, "en", 1, "y"), (101, "de", 2, "y"), (102, "en", 3, "y")
    ]


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_without_language_labels_stay(spark, label):
    rows = [(1, "the dog and this", label), (2, "слово", label), (3, None, label), (4, "12 !", label), (5, "", label)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}


def test_personal_data_rules():
    # The values are made up for the test.
    text = "ä a.b@mail.example.com, x@nodot 10.0.0.256, 1.2.3.4, 4111 1111 1111 1111, +1 (555) 010-9999, " + "7" * 5000
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert list(personal_data.find_emails(text)) == [m.span() for m in email.finditer(text)]
    found = [(kind, text[s:e]) for kind, s, e in personal_data.base_spans(text)]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def test_classifier_accepts_spans_that_labelers_agree_on():
    found = personal_data.train_classifier([("phone", "yyy-", 50), ("phone", "yy--", 50), ("phone", "-yy-", 5), ("phone", "-nnn", 20)])
    assert found["phone", "yyy-"] > 0.5 > found["phone", "-nnn"]


def test_personal_data_equals_plain_patterns_and_adds_to_them(spark):
    # All names, numbers and keys are made up for the test.
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    added = {
        0: [("email", "jo.doe (at) mail (dot) example.org")],
        1: [("phone", "(555) 234-0199")],
        2: [("secret", key)],
        3: [],
        4: [],
        5: [("phone", "030 2345 6789")],
    }
    texts = [
        "write to jo.doe (at) mail (dot) example.org soon",
        "call (555) 234-0199 or +1 (555) 010-9998",
        f'token = "{key}" for a@b.example.com',
        f"see commit {key} of 01-02-2020, https://example.com/2020/05/a-long-title-with-words",
        "550e8400-e29b-41d4-a716-446655440000 and 1.2.3.400 and 4111 1111 1111 1112",
        "Telefon 030 2345 6789, Karte 4111 1111 1111 1111",
        None,
        "",
    ]
    common = [f"mail x{i}@mail.example.com from 10.1.2.{i} card 4111-1111-1111-1111 phone +1 (555) 010-{1000 + i}" for i in range(40)]
    texts += common + common[:1]
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub(r"\D", "", m)) <= 19 and personal_data.luhn(re.sub(r"\D", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["doc_id"]] or ""
        base = [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, good) in plain.items() for m in re.finditer(pattern, text) if good(m[0])]
        assert r["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in plain] == [sum(x.startswith(kind) for x in base) for kind in plain]
        spans = [x.split(":") for x in r["spans"].split(",") if x]
        more = [(kind, text[int(s) : int(e)]) for kind, s, e in spans if f"{kind}:{s}:{e}" not in base]
        assert len(spans) == len(base) + len(more) == r["n_spans"]
        assert more == added.get(r["doc_id"], [])


def test_proposals_stay_fast_on_long_texts():
    for text in ("a1" * 300_000, "12 " * 200_000, "1.2.3.4 (555) 234-0199 " * 20_000):
        start = time.monotonic()
        personal_data.proposed_spans(text, personal_data.base_spans(text))
        assert time.monotonic() - start < 20


def test_url_parts_and_rules(spark):
    urls = ["https://A.Example.com/en/x?q", "http://www.example.com/en/", "https://x.net/fr/1#a", "nothing", None, "ftp://notexample.com", "a://b.co.uk/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, spark.createDataFrame([(4, 1)], "page_id long, bad int")).collect()}
    assert [found[i]["host"] for i in range(7)] == ["a.example.com", "www.example.com", "x.net", "", "", "notexample.com", "b.co.uk"]
    assert [found[i]["rule"] for i in range(7)] == ["example.com/en/", "www.example.com/en/", "net/fr/", None, None, None, None]
    assert [found[i]["verdict"] for i in range(3)] == ["block", "allow", "block"]


def test_hosts_like_all_others_are_allowed(spark):
    pages = [(i, f"https://h{i % 20}.org/{i}", int(i // 20 % 5 < 2)) for i in range(2000)]
    pages += [(i, "https://bad.org/", 1) for i in range(2000, 2100)]
    found = url_filter.judge_urls(
        spark.createDataFrame([p[:2] for p in pages], "page_id long, url string"),
        spark.createDataFrame([p[::2] for p in pages], "page_id long, bad int"),
    )
    assert {r["host"] for r in found.where("verdict = 'block'").collect()} == {"bad.org"}


def test_ports_and_addresses_have_no_domain_of_their_own(spark):
    hosts = ["a.example.com:8080", "example.com", "10.1.2.3", "10.9.2.3:80", "[::1]:80", "x.shop.co.uk:1", ""]
    found = url_filter.with_levels(spark.createDataFrame([(h,) for h in hosts], "host string")).collect()
    assert [(r["domain"], r["suffix"]) for r in found] == [
        ("example.com", "com"), ("example.com", "com"), ("10.1.2.3", "10.1.2.3"), ("10.9.2.3", "10.9.2.3"), ("[::1]", "[::1]"), ("shop.co.uk", "co.uk"), ("", "")
    ]


def test_large_pages_fill_files_of_their_own(spark, tmp_path):
    rows = [(i, "u", chr(97 + i) * size) for i, size in enumerate([200, 1 << 16, 1 << 22, 1 << 22, 300])]
    path = f"{tmp_path}/warc"
    found = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
    assert {r["page_id"]: r["payload_bytes"] for r in found.collect()} == {i: len(t) for i, _, t in rows}
    assert len(list((tmp_path / "warc").glob("*.gz"))) == 4


def test_archives_are_dated_in_utc(spark, tmp_path):
    import datetime as dt

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        pages = spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string")
        warc.write_archives(warc.resolve_revisits(pages), f"{tmp_path}/warc")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    ((head, _),) = warc.parse_records(b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "warc").glob("*.gz")))
    written = dt.datetime.strptime(head["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ")
    assert abs(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - written) < dt.timedelta(minutes=10)


def test_archives_round_trip(spark, tmp_path):
    page = "<p>ü\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(3, "http://a/\r\nx", page), (1, None, page), (2, "u", "short"), (4, "u", "short"), (5, "u", None)]
    found = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/warc").collect()
    size = len(page.encode())
    assert {(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in found} == {
        (1, size, "response", None), (3, size, "revisit", 1), (2, 5, "response", None), (4, 5, "response", None), (5, 0, "response", None)
    }


def test_words_with_half_a_hash_in_common_keep_their_own_pairs():
    first = np.array([0xABCDEF0100000001, 0xABCDEF0100000002, 0xABCDEF0100000001], np.uint64)
    second = np.array([0x1234567800000001, 0x1234567800000001, 0x1234567800000002], np.uint64)
    keys = ngram_scores.pair_keys(first, second)
    assert len(set(keys.tolist())) == 3 and len(set((keys >> np.uint64(32)).tolist())) == 1
    trie = ngram_scores.PairTrie(np.sort(keys), np.array([1, 10, 100]))
    assert trie.lookup(np.sort(keys)).tolist() == [1, 1 + ngram_scores.STEPS, 1 + 2 * ngram_scores.STEPS]


def test_scores_match_direct_counts(spark):
    rows = [(i, " ".join(words(i, 30)).upper() if i % 5 else None, i % 4 == 0) for i in range(40)]
    tokens = {i: [*(t or "").lower().split(), None] for i, t, _ in rows}
    single, pair = Counter(), Counter()
    for i, _, held in rows:
        if not held:
            single.update(tokens[i])
            pair.update(zip([None, *tokens[i]], tokens[i]))
    total, distinct = single.total(), len(single)
    p = {w: (single[w] + 1) / (total + distinct + 1) for w in [*WORDS, None]}
    found = ngram_scores.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    for r in found:
        own = tokens[r["doc_id"]]
        assert r["base_score"] == pytest.approx(sum(log10(p[w]) for w in own))
        expected = sum(log10((pair[v, w] + ngram_scores.WEIGHT * p[w]) / (single[v] + ngram_scores.WEIGHT)) for v, w in zip([None, *own], own))
        assert r["score"] == pytest.approx(expected, abs=1e-3)
        assert (r["n_tokens"], r["train_tokens"]) == (len(own), total)
    assert len(found) == len(rows)


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(block_search, "BLOCK", 16)
    x = np.random.default_rng(0).normal(size=(300, 8)).round(2)
    x[50:60] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (950, [None] * 8), (1000, [float("nan")] * 8)]
    found = vector_search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    whole, expected = np.floor(256 * x), set()
    for i in range(0, 300, 50):
        scores = whole @ whole[i]
        best = sorted((-s, j) for j, s in enumerate(scores) if j != i)[:5]
        expected |= {(i, k + 1, j, int(-s)) for k, (s, j) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected


def test_empty_tables(spark, empty, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert packing.pack_documents(empty).count() == 0
    assert exact_dedup.find_copies(empty).count() == 0
    assert near_dedup.near_copies(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0
    assert ngram_scores.score_texts(empty.withColumn("held_out", F.lit(False))).count() == 0
    assert language_id.name_languages(empty).count() == 0
    assert warc.archive_pages(pages, f"{tmp_path}/warc").count() == 0
    assert url_filter.judge_urls(pages, spark.createDataFrame([], "page_id long, bad int")).count() == 0
    assert vector_search.top_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
