"""Corpus operators against brute force, round trips and held-out rows. All texts are made up for the tests."""

import hashlib
import itertools
import json
import random

import numpy as np
import pytest
import xxhash

from streamlens.llm import language, lines, mixing, packing, privacy, quality, search, simhash, toxicity, warc
from streamlens.session import new_run_dir

DOCS = "doc_id long, text string"
ODD_TEXTS = [None, "", " \n\t", "one", "one", "a b", "word " * 30_000, "naïve 漢字 🎉 x²"]


def words(rng, n, stock):
    return " ".join(rng.choices(stock, k=n))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([*enumerate(ODD_TEXTS), (3, "one"), (None, "one")], DOCS)


def test_targets_share_all_words_and_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 300), (None, 200)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a is capped at 30; the other 980 go to b, c and the null source by 2 : 1 : 5, where the last is capped at 600.
    assert got == pytest.approx({"a": 30, None: 600, "b": 380 * 2 / 3, "c": 380 / 3})


def test_mix_comes_near_targets_and_reruns_agree(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice("aaabc"), rng.randrange(1, 400)) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    runs = [mixing.mix_sources(d, group_rows=200).toPandas().sort_values("doc_id").reset_index(drop=True)
            for d in (df, df.repartition(5))]
    assert runs[0].equals(runs[1])
    taken = (runs[0]["size"] * runs[0]["copies"]).groupby(runs[0]["source"]).sum()
    target = runs[0].groupby("source")["target"].first()
    assert (abs(taken - target) < 0.02 * target).all() and runs[0]["copies"].max() <= 3


def test_mix_of_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (None, "s", 0), (2, "s", 7)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    assert mixing.mix_sources(df).count() == 4
    assert mixing.mix_sources(df.limit(0)).count() == 0


def slow_fingerprint(text):
    found = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(found[i:i + 3]), 42) for i in range(max(1, len(found) - 2))] if found else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark, odd):
    got = simhash.fingerprints(odd).collect()
    assert [r.fp % 2 ** 64 for r in got] == [slow_fingerprint(t) for t in [*ODD_TEXTS, "one", "one"]]


@pytest.mark.parametrize("long_list", [2048, 4])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, long_list):
    monkeypatch.setattr(simhash, "LONG_LIST", long_list)
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for start in list(prints)[:20]:
        for _ in range(12):  # chains of near copies
            start ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5)))
            prints.add(start)
    prints = sorted(prints)
    df = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fp long")

    def groups(edges):
        root = {p: p for p in prints}
        find = lambda p: p if root[p] == p else find(root[p])
        for a, b in edges:
            root[find(a)] = find(b)
        return {frozenset(q for q in prints if find(q) == find(p)) for p in prints}

    got = [(r.a % 2 ** 64, r.b % 2 ** 64) for r in simhash.near_links(df).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in got)
    assert groups(got) == groups((a, b) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 3)


def test_near_duplicate_groups(spark, odd):
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(odd).collect()}
    assert {(0, 0), (1, 0), (2, 0), (3, 3), (4, 3), (None, 3)} <= got
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_rare_languages_are_sampled_whole(spark):
    df = spark.range(60_000).selectExpr("id AS doc_id", "if(id % 20000 = 7, 'rare', 'common') AS lang")
    got = {r["lang"]: r["count"] for r in language.sample_of_each(df, 5000).groupBy("lang").count().collect()}
    assert got["rare"] == 3 and 4500 < got["common"] < 5500


def test_languages_of_held_out_rows(spark, odd):
    rng = random.Random(3)
    stock = {"xx": ["kala", "vesi", "talo", "metsä"], "yy": ["strom", "hrad", "krk", "vlk"], "zz": ["luna", "sole", "mare", "fiore"]}
    rows = [(i, words(rng, 12, stock[k]), k) for i, k in enumerate(rng.choices(list(stock), k=300))]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(df.where("doc_id < 200"))
    wrong = language.identify(df, model).join(df, "doc_id").where("doc_id >= 200 AND lang <> lang_pred")
    assert wrong.isEmpty()
    assert [r.lang_pred for r in language.identify(odd, model).collect()][:3] == ["und"] * 3
    assert {r.lang_pred for r in language.identify(odd, language.fit(df.limit(0))).collect()} == {"und"}


def test_codewords_differ_in_several_bits():
    for n in (2, 4, 7, 20):
        code = language.codewords(n)
        apart = [(a != b).sum() for a, b in itertools.combinations(code, 2)]
        assert min(apart) >= code.shape[1] // 4


def slow_repeats(text, n=5):
    found = text.split()
    spans = [tuple(found[i:i + n]) for i in range(len(found) - n + 1)]
    return len({i + k for i, s in enumerate(spans) if spans.count(s) > 1 for k in range(n)})


def test_repeated_words_and_lines():
    rng = random.Random(4)
    for size in (0, 4, 5, 6, 9, 60):
        text = words(rng, size, ["a", "b"])
        assert quality.repeated_words(text.encode().split()) == slow_repeats(text)
    assert quality.repeated_lines(b"a\nb\n \n \na\na") == 2


def test_junk_is_rejected_and_clean_text_kept(spark, odd):
    rng = random.Random(5)
    stock = ["river", "stone", "walks", "under", "green", "light", "morning", "over"]
    clean = [(i, " ".join(rng.sample(stock, 8)) + " " + words(rng, 30, [w + rng.choice("aeiou") for w in stock] * 9)) for i in range(60)]
    junk = [(100 + i, " ".join(f"{rng.randrange(10 ** 6)}###%%%" for _ in range(40))) for i in range(10)]
    df = spark.createDataFrame(clean + junk, DOCS)
    got = quality.judge(df, quality.fit(df, df.where("doc_id < 60"))).where("NOT base_failed")
    assert got.where("kept AND doc_id >= 100 OR NOT kept AND doc_id < 100").isEmpty()
    rows = quality.judge(odd, np.zeros(2 ** quality.BITS, np.float32)).collect()
    assert [r.n_words for r in rows[:7]] == [0, 0, 0, 1, 1, 2, 30_000] and not any(r.kept for r in rows[:7])


def test_every_trusted_document_counts(spark):
    folder = new_run_dir(spark, "labels-test")
    spark.range(30_000).selectExpr("id AS doc_id", "1L AS quality").write.parquet(f"{folder}/labels.parquet")
    docs = spark.range(25_000).selectExpr("id AS doc_id", "'some text' AS text")
    assert quality.trusted_documents(spark, folder, docs).count() == 25_000


def test_packing_keeps_every_id_once(spark, odd):
    from tokenizers import Tokenizer
    vocabulary = packing.read_vocabulary()
    plain = Tokenizer.from_str(vocabulary)
    encode = packing.encoder(vocabulary)
    assert encode.__name__ == "fast_where_plain"  # the probe agreed
    special = json.loads(vocabulary)["added_tokens"][0]
    assert encode(f"a{special['content']}b") == [*encode("a"), special["id"], *encode("b")]
    got = packing.pack(odd.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), vocabulary).toPandas()
    for doc, rows in got.sort_values("start").groupby("doc_id"):
        want = plain.encode(ODD_TEXTS[doc] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(rows["ids"]), "<u4").tolist() == want
        assert (rows["doc_tokens"] == len(want)).all() and (rows["start"] == rows["length"].cumsum() - rows["length"]).all()
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert (rows["offset"] == rows["length"].cumsum() - rows["length"]).all()
        assert rows["length"].sum().item().bit_count() == 1 and rows["length"].sum() <= 1024


def test_open_windows_grow_far_slower_than_pieces():
    still_open = {}
    for pieces in (1000, 16_000):
        rng, windows = np.random.default_rng(6), packing.Windows(64)
        sizes = rng.integers(1, 64, pieces)
        placed = sum(len(p[2]) for n in sizes for p in windows.add((0, 0, np.zeros(n))) or ())
        still_open[pieces] = windows.open
        assert placed + sum(len(p[2]) for w in windows.close() for p in w) == sizes.sum()
    assert still_open[16_000] < 5 * still_open[1000]


def test_surrogates_keep_type_and_identity(spark):
    text = ("Mr Smith, Mrs Anna Jones and Господин Иванов: +1 (202) 555-1788, 202 555-1788, ann@mail.example.com, "
            "10.20.30.40, 4111 1111 1111 1111, password=hunter2hunter2, version 4.0.")
    df = spark.createDataFrame([(1, text), (2, "ANN@mail.example.com met Mr Smith."), (3, None), (4, ""), (5, "all clean 3.1")], DOCS)
    got = {r.doc_id: r for r in privacy.replace_entities(df, "test key").collect()}
    for secret in ("Smith", "Jones", "Иванов", "1788", "ann@", "10.20.30.40", "1111", "hunter2"):
        assert secret not in got[1].text
    first, second = got[1].text.split(": ")[1].split(", ")[:2]
    assert first.startswith("+1 (") and first[4:].translate(str.maketrans("", "", "() -")) == second.translate(str.maketrans("", "", " -"))
    assert got[2].text.split()[0].lower() in got[1].text and got[1].text.split(",")[0] == got[2].text.split(" met ")[1][:-1]
    assert (got[3].text, got[4].text, got[5].text) == (None, "", "all clean 3.1") and got[5].entities == 0


def test_secrets_of_letters_only_are_replaced(spark):
    texts = ["the password=correcthorse was here", "API_KEY: batterystaple"]  # made up for this test
    got = [r.text for r in privacy.replace_entities(spark.createDataFrame([*enumerate(texts)], DOCS), "test key").collect()]
    assert not any(s in t for s in ("correcthorse", "batterystaple") for t in got)
    assert {t[:9] for t in got} == {"the passw", "API_KEY: "}


def test_telephone_and_card_numbers_in_any_grouping(spark):
    numbers = ["+14155550123", "+1 (415) 555-0123", "+33 1 42 68 53 00", "+33.1.42.68.53.00", "3782 822463 10005"]  # made up for this test
    df = spark.createDataFrame([(i, f"call {n}, now") for i, n in enumerate(numbers)], DOCS)
    got = [r.text[5:-5] for r in privacy.replace_entities(df, "test key").orderBy("doc_id").collect()]
    digits = ["".join(filter(str.isdigit, n)) for n in got]
    assert all(a != b and [len(x) for x in a.split()] == [len(x) for x in b.split()] for a, b in zip(got, numbers))
    assert digits[0] == digits[1] and digits[2] == digits[3] and got[0][:2] == "+1" and got[2][:3] == "+33"


def test_one_person_keeps_one_name_in_a_document(spark):
    # Made-up people for this test.
    text = ("Mr John Smith came. Mr Smith left. SMITH's car; Dr John Smith wrote; John Smith signed. "
            "Frau Dr. O'Hara-Lund met Ms Anna Smith, and Anna left. Smithson stayed, ann@x.org too.")
    df = spark.createDataFrame([(1, text, "a", "b"), (2, "Ms Smith, Smith", "a", "b"), (3, "Smith", None, None)], DOCS + ", _doc string, attempts string")
    got = {r.doc_id: r for r in privacy.replace_entities(df, "test key").collect()}
    new = got[1].text
    john, smith = new.split()[1:3]
    smith = smith.strip(".")
    anna = new.split("met Ms ")[1].split()[0]
    assert new.startswith(f"Mr {john} {smith} came. Mr {smith} left. {smith.upper()}'s car; Dr {john} {smith} wrote; {john} {smith} signed. Frau Dr. ")
    assert f" met Ms {anna} {smith}, and {anna} left. Smithson stayed, " in new and len({john, smith, anna}) == 3
    assert not any(x in new for x in ("John", "Smith ", "SMITH", "Hara", "Lund", "Anna", "ann@"))
    assert got[2].text == f"Ms {smith}, {smith}" and got[3].text == "Smith"
    assert (got[1]["_doc"], got[1].attempts, got[2].entities) == ("a", "b", 2)


def test_surrogates_run_out_without_end(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    df = spark.createDataFrame([(i, f"{c}@made.example") for i, c in enumerate(letters)], DOCS)  # every short address is taken
    got = {r.text for r in privacy.replace_entities(df, "test key").collect()}
    assert len(got) == 26 and not got & {r.text for r in df.collect()}


def test_surrogates_of_different_entities_differ(spark):
    df = spark.createDataFrame([(i, f"Mr {a}{b}{c}en") for i, (a, b, c) in enumerate(itertools.product("BDFGKLMN", "aeiou", "bdfgklmnprst"))], DOCS)
    got = [r.text for r in privacy.replace_entities(df, "test key").collect()]
    assert len(set(got)) == len(got) and not {r.text for r in df.collect()} & set(got)


def test_templates_with_open_fields_are_dropped(spark):
    rng = random.Random(7)
    stock = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("bel", "dor", "fin", "gam", "hul")]
    rows = [(i, f"{words(rng, 40, stock)}\nPosted by user {stock[i]} on the city forum page {i} today\n{words(rng, 40, stock)}") for i in range(20)]
    rows += [(50 + i, f"a whole text that many sites have copied\nand its second line {'x' * i}") for i in range(8)]  # near copies
    df = spark.createDataFrame([(*r, "extra") for r in rows + [(90, None), (91, "")]], DOCS + ", leaf string")
    got = {r.doc_id: r for r in lines.drop_templates(df).collect()}
    assert all("Posted" not in got[i].text and got[i].dropped_lines == 1 for i in range(20))
    assert all(got[i].text == t for i, t in rows[20:]) and got[90].text is None and got[91].text == ""


def test_pages_of_mostly_boilerplate_lose_it_and_copies_stay(spark):
    rng = random.Random(10)
    stock = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("bel", "dor", "fin", "gam", "hul")]
    menu = "home news sport weather travel money food music films books games and more from all our pages"
    pages = [(i, f"{menu}\n{words(rng, 6, stock)}") for i in range(12)]
    story = [words(rng, 12, stock) for _ in range(9)]
    copied = []
    for i in range(7):  # near copies, each with another word of another line changed
        edited = [x.split() for x in story]
        edited[i][5] = f"new{'x' * i}"
        copied.append((50 + i, "\n".join([menu, *map(" ".join, edited)])))
    got = {r.doc_id: r for r in lines.drop_templates(spark.createDataFrame(pages + copied, DOCS)).collect()}
    assert all(got[i].text == t.split("\n")[1] for i, t in pages)
    assert all(got[i].text == t for i, t in copied)


def test_long_passages_recur_from_two_texts_on(spark):
    rng = random.Random(11)
    stock = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("bel", "dor", "fin", "gam", "hul")]
    long, short = words(rng, 55, stock), words(rng, 30, stock)
    own = [words(rng, 40, stock) for _ in range(4)]
    twins = [(10, f"{words(rng, 60, stock)}\n{own[0]} one"), (11, "")]
    twins[1] = (11, twins[0][1].replace(" one", " two"))  # near copies
    df = spark.createDataFrame([(i, f"{x}\n{long if i < 2 else short}") for i, x in enumerate(own)] + twins, DOCS)
    got = {r.doc_id: r.text for r in lines.drop_templates(df).collect()}
    assert got == {0: own[0], 1: own[1], 2: f"{own[2]}\n{short}", 3: f"{own[3]}\n{short}", **dict(twins)}


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(8)
    v = rng.integers(-9, 9, (400, 6))
    v[50:80] = v[50]  # ties
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, v array<long>")
    got = search.top_matches(df, df.where("vec_id % 7 = 0"), k=5, block=90).toPandas()
    for q, rows in got.sort_values("rank").groupby("query_id"):
        best = sorted((-int(v[q] @ v[i]), i) for i in range(400) if i != q)[:5]
        assert [(-s, i) for i, s in zip(rows["vec_id"], rows["score"])] == best
    assert len(search.top_matches(df.where("vec_id < 3"), df.where("vec_id < 3"), k=5).collect()) == 6


def test_a_batch_of_queries_gets_exact_scores_of_any_size():
    rng = np.random.default_rng(4)
    for most in 2, 60, 10 ** 8:  # many equal scores; scores that a 32-bit float rounds
        v, ids = rng.integers(-most, most + 1, (300, 5)), rng.integers(0, 250, 300)  # some ids come twice
        v[:20] = 0
        asked = np.arange(0, 300, 4)
        found = {}
        for own, near, scores in search.ImpactIndex(ids, v).top(v[asked], ids[asked], 7):
            found.setdefault(own[0], []).append([*zip(near, scores)])
        for q in asked:
            best = sorted((-int(v[q] @ v[i]), ids[i]) for i in range(300) if ids[i] != ids[q])[:7]
            assert [(i, -s) for s, i in best] in found[ids[q]]


def test_search_leaves_out_vectors_without_an_id_or_a_finite_component(spark, tmp_path):
    rows = [(0, [1.0, 0.5]), (20, [0.5, 1.0]), (1, [1.0, 1.0]), (1, [-1.0, 0.0]), (None, [9.0, 9.0]), (2, None), (3, [None, 1.0]),
            (4, [float("nan"), 1.0]), (40, [float("inf"), 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in search.nearest_vectors(spark, str(tmp_path)).collect()}
    assert got == {(0, 1, 1, 6144), (0, 2, 20, 4096), (0, 3, 1, -4096), (20, 1, 1, 6144), (20, 2, 0, 4096), (20, 3, 1, -2048)}


def test_toxicity_of_held_out_rows(spark, odd):
    rng = random.Random(9)
    stock = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("bel", "dor", "fin", "gam", "hul")]
    bad = ["grumpf", "snarkol", "blechty"]
    rows = [(i, words(rng, 30, stock) + (f" {rng.choice(bad)}{rng.choice(['', 'en', 'er'])}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic long")
    model = toxicity.fit(df.where("doc_id < 280"))
    assert toxicity.score(df, model).where("doc_id >= 280 AND predicted <> toxic").isEmpty()
    assert [r.predicted for r in toxicity.score(odd, model).collect()] == [0] * 10
    assert toxicity.score(odd, toxicity.fit(df.limit(0))).where("score > 0.01").isEmpty()


def test_archives_round_trip(spark):
    page = "<p>ä</p>" * 40
    rows = [(3, "http://a/\r\nX: y", page), (1, None, page), (2, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (7, "u", "z" * 3_000_000)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_run_dir(spark, "warc-test")
    index = warc.archive(df, folder)
    got = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items() if k in (1, 3, 6)} == {1: ("response", None), 3: ("revisit", 1), 6: ("response", None)}
    for page_id, _, html in rows:
        body = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
    assert warc.read_records(warc.archive(df.limit(0), folder), folder).count() == 0
