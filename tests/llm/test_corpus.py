"""Corpus operators against brute force, round trips and held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetcast.llm import (arrowfiles, common, language, minhash, mixing, neighbours, packing, pseudonyms, quality, toxicity,
                           wrappers)
from fleetcast.llm.common import n_words

DOCS = "doc_id long, text string, lang string, source string, sequence_id int"
rng = np.random.default_rng(1)
VOCABULARY = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(400)]


def text(n: int, seed: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, null, empty and long texts, null sources, and a column that clashes with a result's."""
    rows = [(i, text(60 + i, i), "en", "a" if i % 3 else "b", 0) for i in range(1, 30)]
    rows += [(100, None, None, None, 0), (101, "", "en", None, 0), (102, " \n\t ", "en", "a", 0), (103, "one two", "en", "c", 0)]
    rows += [(200 + i, text(65, 5) + f" extra{i}", "en", "a", 0) for i in range(8)]
    rows += [(300, text(65, 5), "de", "a", 0), (301, text(9000, 7), "de", "b", 0), (302, "ONE TWO", "en", "a", 0)]
    return spark.createDataFrame(rows, DOCS).persist()


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_equal_all_pairs(docs):
    def shingles(t, k=5):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()

    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect()}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    found = minhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}


def test_followers_of_one_leader_are_linked_exactly(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 4)
    words = text(100, 3).split()
    rows = [(0, " ".join(words))]
    for i in range(1, 13):  # each pair changes the same four words, and so is closer to itself than to the original
        changed = list(words)
        for k in range(4):
            changed[(i // 2 * 7 + k * 24) % 100] = f"new{i // 2}"
        rows.append((i, " ".join(changed) + f" end{i}"))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in minhash.near_duplicates(df, percent=85).collect()}
    assert all(found[i] == found[i + 1] for i in range(2, 12, 2))


def test_mix_meets_its_targets(docs, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_SLICE", 5)
    rows = [r.asDict() for r in mixing.mix(docs, n_words(F.col("text"))).collect()]
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    total = sum(r["size"] for r in rows)
    targets = {source[r["doc_id"]]: r["target"] for r in rows}
    assert len(rows) == len(source) and abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for name, target in targets.items():
        assert 0 <= target - sum(r["taken"] for r in rows if source[r["doc_id"]] == name) < 1
    assert all(r["taken"] <= 2 * r["size"] for r in rows)


def test_quality_counts_and_verdict(spark):
    good = [(i, text(200, i) + "\nlast line", "en", "a", 0) for i in range(40)]
    odd = [(100, " ".join(w + "###" for w in text(200, 50).split()), "en", "a", 0), (101, "a b c " * 40, "en", "a", 0),
           (102, None, None, None, 0), (103, "x y z\nq x y z\n\nq x y z", "en", "a", 0)]
    found = {r["doc_id"]: r for r in quality.judge(spark.createDataFrame(good + odd, DOCS)).collect()}
    assert all(found[i]["kept"] for i in range(40))
    assert not found[100]["kept"] and found[100]["failed_rules"] == ["symbol_share"] and found[100]["n_symbols"] == 600
    assert found[101]["base_failed"] and found[101]["n_repeat_words"] == 120 and found[102]["n_words"] == 0
    assert found[103]["n_dup_lines"] == 1 and found[103]["n_repeat_words"] == 11


def test_a_source_with_much_junk_does_not_raise_its_limits(spark, monkeypatch):
    monkeypatch.setattr(quality, "SMALLEST_GROUP", 20)
    def marked(i):  # made-up symbol spam
        return " ".join(w + "###" for w in text(80, i).split())
    rows = [(i, text(80, i), "en", "good", 0) for i in range(100)] + [(100 + i, text(80, 100 + i), "en", "bad", 0) for i in range(20)]
    rows += [(200 + i, marked(i), "en", "bad", 0) for i in range(15)] + [(300 + i, marked(300 + i), "en", "code", 0) for i in range(20)]
    kept = {r["doc_id"] for r in quality.judge(spark.createDataFrame(rows, DOCS)).where("kept").collect()}
    assert kept == {r[0] for r in rows if not 200 <= r[0] < 300}


def test_stages_keep_rows_with_missing_and_repeated_ids(spark, tmp_folder):
    rows = [(None if i < 5 else 7, text(60, i), "en", "a", 0) for i in range(10)]
    rows += [(7, text(60, 9), "en", "a", 0), (None, text(60, 9), "en", "a", 0)]  # copies
    df = spark.createDataFrame(rows, DOCS)
    kept = minhash.distinct_corpus(spark, df, tmp_folder).collect()
    assert sorted(r["text"] for r in kept) == sorted(text(60, i) for i in range(10)) and kept[0].asDict().keys() == set(df.columns)
    # At 150 % of the words, 10 texts of one length are taken 15 times, each once or twice.
    mixed = [r["text"] for r in mixing.mixed_corpus(spark, df.limit(10), tmp_folder).collect()]
    assert len(mixed) == 15 and {mixed.count(text(60, i)) for i in range(10)} == {1, 2}
    # Invented insults; only they make a row go.
    bad = [(None, f"{text(12, i)} {'idiots stooges' if i % 2 else ''}", "en", "a", 0) for i in range(20)]
    known = [(i, f"{text(12, i)} {'idiots stooges' if i % 2 else ''}", "en", "a", 0) for i in range(100, 300)]
    spark.createDataFrame([(r[0], r[0] % 2) for r in known], "doc_id long, toxic int").write.parquet(f"{tmp_folder}/labels.parquet")
    civil = toxicity.civil_corpus(spark, spark.createDataFrame(bad + known, DOCS), tmp_folder).collect()
    assert len(civil) == 110 and not any("idiots" in r["text"] for r in civil)


def test_pseudonyms_keep_the_format_and_the_links(spark):
    # Invented numbers and addresses.
    rows = [(1, "Card 4539 1488 0343 6467, born 1980-02-29, call +1 (319) 555-5132.", 9), (2, "4539148803436467 from 10.1.2.3 SSN 123-45-6789", 9),
            (3, "4539148803436468 on 2021-02-30, v2.0", 9), (4, None, 9), (5, "", 9), (6, "a.b@mail.example.com A.B@mail.example.com", 9)]
    df = spark.createDataFrame(rows, "doc_id int, text string, n int")
    out = {r["doc_id"]: r for r in pseudonyms.pseudonymise(df, "text", "key", "n").collect()}
    card, born = re.match(r"Card (\d{4} \d{4} \d{4} \d{4}), born (\S+), call \+1 \(\d{3}\) \d{3}-\d{4}\.$", out[1]["text"]).groups()
    assert card != "4539 1488 0343 6467" and out[2]["text"].startswith(card.replace(" ", ""))
    assert dt.date.fromisoformat(born) != dt.date(1980, 2, 29)
    assert out[3]["text"] == rows[2][1] and out[4]["text"] is None and out[5]["text"] == ""
    assert len(set(out[6]["text"].split())) == 1 and [out[i]["n"] for i in range(1, 7)] == [3, 3, 0, 0, 0, 2]


def test_digit_permutation_is_one_to_one(spark):
    new = spark.range(1000).select(pseudonyms.permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "key", F.lit("x")).alias("d"))
    assert new.distinct().count() == 1000 and new.where("length(d) = 3").count() == 1000


def test_packing_is_whole_gapless_and_as_good_as_in_one_partition(docs, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_PARTITION", 12)
    rows = packing.pack(docs, tokenizer("word_bpe_49k.json"), capacity=512).toPandas()
    own = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for r in docs.collect():
        ids = np.array([*own.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = rows[rows["doc_id"] == r["doc_id"]].sort_values("piece")
        assert pieces["length"].sum() == len(ids)
        assert [zlib.crc32(ids[s:s + 512].tobytes()) for s in pieces["start"]] == pieces["ids_crc32"].tolist()
    placed = rows.sort_values(["sequence_id", "offset"])
    lengths = placed.groupby("sequence_id")["length"]
    assert (lengths.cumsum() - placed["length"] == placed["offset"]).all() and lengths.sum().max() <= 512
    # Small partitions that exchange their open sequences do as well as one that sees every piece.
    assert lengths.ngroups <= packing.best_fit(rows["length"].to_numpy(), 512)[0].max() + 2


def test_packed_sequences_hold_the_token_ids(docs):
    rows = packing.pack(docs, tokenizer("word_bpe_49k.json"), capacity=512).toPandas()
    own = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for r in docs.collect():
        found = b"".join(rows[rows["doc_id"] == r["doc_id"]].sort_values("piece")["ids"])
        assert np.frombuffer(found, "<u4").tolist() == [*own.encode(r["text"] or "", add_special_tokens=False).ids, 0]


def test_token_ids_take_little_room_on_their_way(spark, monkeypatch):
    written = []

    def noted(df, name):
        out = common.stored(df, name)
        written.append((name, sum(os.path.getsize(f.removeprefix("file://")) for f in out.inputFiles())))
        return out

    monkeypatch.setattr(packing, "stored", noted)
    # Words that never come again, so that only the layout of their ids can save room.
    letters = np.random.default_rng(2).choice(list("abcdefghijklmnopqrstuvwxyz "), (8, 20_000))
    df = spark.createDataFrame([(i, "".join(own)) for i, own in enumerate(letters)], "doc_id long, text string").coalesce(1)
    tokens = packing.pack(df, tokenizer("word_bpe_49k.json")).agg(F.sum("length")).first()[0]
    assert dict(written)["pieces"] < 2.2 * tokens


def test_lower_bound_never_exceeds_the_best_packing():
    assert packing.fewest_bins(np.array([6, 6, 6]), 10) == 3
    assert packing.fewest_bins(np.array([5, 5, 4, 6]), 10) == 2
    for seed in range(50):
        sizes = np.random.default_rng(seed).integers(1, 11, 30)
        assert -(-sizes.sum() // 10) <= packing.fewest_bins(sizes, 10) <= packing.best_fit(sizes, 10)[0].max() + 1


def test_arrow_files_give_back_all_ids(docs, tmp_folder):
    path = tokenizer("byte_bpe_50k.json")
    files = arrowfiles.write_sequences(docs, path, tmp_folder, end=2, length=128)
    rows = arrowfiles.read_documents(files).toPandas().sort_values("doc_id")
    own = Tokenizer.from_file(path)
    wanted = [np.array([*own.encode(r["text"] or "", add_special_tokens=False).ids, 2], "<u4") for r in docs.orderBy("doc_id").collect()]
    assert rows["ids_crc32"].tolist() == [zlib.crc32(w.tobytes()) for w in wanted]
    assert rows["start"].tolist() == np.cumsum([0, *map(len, wanted)])[:-1].tolist()
    first = files.orderBy("first_id").first()
    batch = arrowfiles.open_sequences(first["path"]).get_batch(0)
    assert batch["ids"][0].values.to_numpy().tolist() == np.concatenate(wanted)[:128].tolist() and all(batch["mask"][0].as_py())


def test_neighbours_find_nine_of_ten_and_leave_out_unusable_vectors(spark):
    x = np.random.default_rng(2).normal(size=(3000, 16))
    x[500:520] = x[0]  # copies, whose ties go to the smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [1.0, None])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for q in range(0, 3000, 100):
        far = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        hits += len(set(np.lexsort((np.arange(3000), far))[:10]) & set(found[found["query_id"] == q]["vec_id"]))
    assert hits >= 0.9 * 300 and found["query_id"].max() < 3000
    assert found[found["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == list(range(500, 510))


def test_page_text_without_the_parts_around_it(spark):
    def page(i, more=""):
        return (f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href=x>menu {i}</a></nav>{more}"
                f"<div class='content'><h1>Title {i}</h1><p>First &amp; <b>bold</b>\n text<br>here {i}<p>Second, long enough to be the main text.</div>"
                f"<div class='comments'><p>reader {i}</p></div><footer>foot</footer>")
    rows = [(i, "http://a.example/x", page(i, "<div class=ad>buy</div>" if i % 2 else "")) for i in range(6)]
    rows += [(10, None, None), (11, "http://b.example", ""), (12, "not a url", "plain words")]
    found = {r["page_id"]: r["text"] for r in wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nFirst & bold text here 3\nSecond, long enough to be the main text."
    assert found[10] == found[11] == "" and found[12] == "plain words"


def test_each_template_of_a_host_has_its_own_main_text(spark):
    long = "<p>A paragraph with far more text than the other templates of this host have.</p>" * 5
    pages = [f"<body><article>{long}</article></body>"] * 6 + ["<body><div class=product><p>A pump.</p></div></body>",
                                                              "<body><div class=page><div class=job><p>A job.</p></div></div></body>"]
    rows = [(i, url, page) for url in ("http://a.example/x", "no host") for i, page in enumerate(pages)]
    found = wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in found if r["page_id"] == 6} == {"A pump."} and {r["text"] for r in found if r["page_id"] == 7} == {"A job."}


def test_words_in_the_names_of_outer_elements_do_not_hide_the_text(spark):
    beside = "<div class=sidebar><p>Side.</p></div>"
    pages = [f"<body class='has-sidebar'><div><p>The main text.</p></div>{beside}</body>",
             f"<body><div class='content no-sidebar'><p>The main text.</p></div>{beside}</body>",
             f"<body><article class='post comments-open'><p>The main text.</p></article>{beside}</body>"]
    rows = [(i, f"http://{i}.example/x", page) for i, page in enumerate(pages)]
    found = wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r["text"] for r in found] == ["The main text."] * 3


def page_texts(spark, pages):
    rows = [(i, "http://a.example/x", page) for i, page in enumerate(pages)]
    found = wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_the_wrapper_tells_elements_without_names_apart(spark):
    """Text that all pages share goes, though its elements are named like those of the main text; shared paragraphs within that stay."""
    fixed = "<div><p>" + "We sell pumps of all sizes to customers everywhere. " * 9 + "</p><ul><li>Pumps</li></ul></div>"
    pages = [f"<body>{fixed}<div><h1>Title {i}</h1>{f'<p>{text(30, i)}</p>' * (i % 3 + 1)}<p>All rights shared.</p></div>"
             f"{'<div><p>Call us.</p></div>' if i % 2 else ''}</body>" for i in range(12)]
    expected = ["\n".join([f"Title {i}", *[text(30, i)] * (i % 3 + 1), "All rights shared."]) for i in range(12)]
    assert page_texts(spark, pages) == expected


def test_templates_with_many_different_pages_are_aligned_in_groups(spark, monkeypatch):
    monkeypatch.setattr(wrappers, "TOGETHER", 3)
    marks = ["h2", "ul", "pre", "table"]
    pages = ["<body><div><p>Same on all pages, and longer than what differs between them.</p></div><section>"
             + "".join(f"<{m}>{text(3, i)}</{m}>" for k, m in enumerate(marks) if i >> k & 1) + f"<p>{text(9, i)}</p></section></body>"
             for i in range(16)]
    found = page_texts(spark, pages)
    assert all(t.endswith(text(9, i)) and "Same" not in t for i, t in enumerate(found))
    assert [t.count("\n") for t in found] == [i.bit_count() for i in range(16)]


def test_forms_icons_and_marked_words_within_a_text(spark):
    assert page_texts(spark, ["<body><form><div><p>Before <svg/> and after, all of the main text.</p></div></form></body>"]) == [
        "Before and after, all of the main text."]
    assert page_texts(spark, ["<body><p>It begins <span class=share>Share <span>icon</span> now</span> and ends.</p>"
                              "<form><p>Your name</p></form></body>"]) == ["It begins and ends."]


def test_wrappers_fold_repetitions_and_differences():
    a, b = ["ul", "li", "li", "li", "/ul", "p"], ["ul", "li", "/ul", "div", "p"]
    assert wrappers.align(wrappers.folded(a), wrappers.folded(b)) == ["ul", "li+", "/ul", "div?", "p"]


def test_held_out_languages(spark, sf001):
    found = language.identified_documents(spark, sf001).where("held_out")
    lang = spark.read.parquet(f"{sf001}/documents.parquet").select(F.col("doc_id").alias("of"), "lang")
    right = found.join(lang, F.col("doc_id") == F.col("of")).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    model = language.LanguageModel(np.empty((0, 1 << language.BITS), np.float32), np.empty(0, object))
    assert model.predict(["word", ""])[0].tolist() == ["und", "und"]


def test_group_names_do_not_raise_toxicity(spark):
    # Invented sentences in which one group is named in most of the insults.
    rows = []
    for i in range(300):
        bad = i % 2
        who = "muslims" if bad and i % 10 < 8 else "people"
        rows.append((i, f"{text(12, i)} {who} {'idiots ' if bad else ''}{text(6, i + 999)}", bad))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    plain, fair = toxicity.fit(df, fairness=0.0), toxicity.fit(df)
    neutral = f"{text(12, 5000)} muslims {text(6, 5001)}"
    assert fair.score(neutral) < 0.5 and fair.score(neutral) < plain.score(neutral)
    assert fair.score(f"{text(9, 5002)} idiots {text(6, 5003)}") > 0.5 and 0 <= fair.score(None) <= 1


def test_long_clean_texts_are_not_toxic(spark):
    # Invented insults. The long text shares no n-gram with them, but has over a million of its own.
    insults = ["idiots", "stooges", "goats", "toads", "ghosts"]
    df = spark.createDataFrame([(i, f"{text(12, i)} {' '.join(insults) if i % 2 else ''}", i % 2) for i in range(300)],
                               "doc_id long, text string, label int")
    model = toxicity.fit(df)
    long = "".join(np.random.default_rng(4).choice(list("klmnpqruvwxyz "), 4_000_000))
    assert model.score(long) < 0.5 and model.score(f"{long} {' '.join(insults)}") > 0.5


def test_telephone_numbers_stay_linked_and_dates_keep_their_layout(spark):
    # Invented numbers.
    texts = ["+1 319 555 5132", "+13195555132", "+1 (319) 555-5132", "(319) 555-5132", "+49 151 2345 6789", "07/25/2001", "07/08/2001"]
    texts += [f"{m:02}/{d}/1999" for m in range(1, 13) for d in range(13, 29)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = [r["text"] for r in pseudonyms.pseudonymise(df, "text", "key").orderBy("doc_id").collect()]
    numbers = [re.sub(r"\D", "", t)[-10:] for t in out[:4]]
    assert len(set(numbers)) == 1 and numbers[0] != "3195555132" and out[0].startswith("+1 ") and out[4].startswith("+49 ")
    assert all(dt.datetime.strptime(t, "%m/%d/%Y").day > 12 for t in [out[5], *out[7:]]) and len(set(out[7:])) == len(texts) - 7
    assert dt.datetime.strptime(out[6], "%d/%m/%Y")


def test_pseudonyms_need_the_key_of_the_session(spark, tmp_folder):
    spark.createDataFrame([(1, "10.1.2.3")], "doc_id long, text string").write.parquet(f"{tmp_folder}/documents.parquet")
    def found():
        return pseudonyms.pseudonymised_documents(spark, tmp_folder).first()["text"]
    drawn = found()
    assert found() == drawn != "10.1.2.3" and len(pseudonyms.secret_key(spark)) == 64
    spark.conf.set(pseudonyms.KEY_SETTING, "made up for this test")
    try:
        assert found() != drawn
    finally:
        spark.conf.unset(pseudonyms.KEY_SETTING)


def test_without_labels_nothing_is_toxic(spark, docs, tmp_folder):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_folder}/labels.parquet")
    assert toxicity.civil_corpus(spark, docs, tmp_folder).count() == docs.count()
    only = spark.createDataFrame([(i, text(9, i), 1) for i in range(20)], "doc_id long, text string, label int")
    assert toxicity.fit(only).score(text(9, 3)) < 0.5


def test_vectors_of_each_length_are_searched_by_themselves(spark):
    rows = [(i, [float(i + 1), 1.0, 2.0]) for i in range(30)] + [(100 + i, [float(i), 1.0]) for i in range(4)] + [(200, [1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True), 3).collect()
    assert {r["query_id"] for r in found} == {r[0] for r in rows[:-1]} and len(found) == 3 * 34
    assert {r["vec_id"] for r in found if r["query_id"] == 100} == {101, 102, 103}


def test_stages_keep_columns_named_like_those_of_their_own(spark, tmp_folder):
    names = ["row", "doc", "epoch", "times", "taken", "size", "mixed_row", "found", "new", "component_id", "of", "kept_row", "_row"]
    df = spark.createDataFrame([(i, text(60, i), "en", "a", *[99] * len(names)) for i in range(10)],
                               f"doc_id long, text string, lang string, source string, {', '.join(n + ' int' for n in names)}")
    for stage in (minhash.distinct_corpus, mixing.mixed_corpus, pseudonyms.private_corpus):
        out = stage(spark, df, tmp_folder)
        assert out.columns == df.columns and {r[n] for r in out.collect() for n in names} == {99}


def test_one_more_document_does_not_move_limits_much(spark):
    def limit(n):
        rows = [(i, "en", "own" if i < n else "rest", *([0.5 if i < n else 0.0] * 5)) for i in range(n + 2000)]
        measured = spark.createDataFrame(rows, "doc_id long, lang string, source string, " + ", ".join(f"{r} double" for r in quality.RULES))
        return quality.limits(measured).where("of_source = 'own'").first()["limits"]["symbol_share"]
    steps = [limit(n) for n in (100, 101, 150, 199, 200)]
    assert steps == sorted(steps) and steps[1] - steps[0] < 0.02 and steps[4] - steps[3] < 0.02 and steps[4] > steps[0] + 0.4


def test_texts_that_spell_out_special_tokens_get_the_same_ids(spark):
    texts = ["a <|endoftext|> b", "<|startoftext|>The end.<|endoftext|>", "<|endoftext|>", "x<|endoftext|>\n\n  y"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    own = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    found = {r["doc_id"]: r["ids_crc32"] for r in packing.pack(df, tokenizer("word_bpe_49k.json")).collect()}
    assert found == {i: zlib.crc32(np.array([*own.encode(t, add_special_tokens=False).ids, 0], "<u4").tobytes()) for i, t in enumerate(texts)}


def test_the_corpus_pipeline_from_end_to_end(spark, docs, tmp_folder):
    import corpus_pipeline
    rows = [(1000 + i, f"{text(80, i + 500)} {'idiots stooges' if i % 2 else ''}", "en", "a", 0) for i in range(200)]  # invented insults
    whole = docs.drop("sequence_id").union(spark.createDataFrame(rows, DOCS).drop("sequence_id"))
    whole.write.parquet(f"{tmp_folder}/documents.parquet")
    spark.createDataFrame([(r[0], r[0] % 2) for r in rows], "doc_id long, toxic int").write.parquet(f"{tmp_folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, tmp_folder).toPandas()
    kept = set(packed["doc_id"])
    assert not kept & {r[0] for r in rows if r[0] % 2} and {r[0] for r in rows if not r[0] % 2} <= kept
    assert not kept & {*range(200, 208), 300} and 5 in kept  # near copies of 5
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert minhash.near_duplicates(none).count() == mixing.mix(none, n_words(F.col("text"))).count() == 0
    assert quality.judge(none).count() == packing.pack(none, tokenizer("word_bpe_49k.json")).count() == 0
    assert pseudonyms.pseudonymise(none, "text", "key").count() == 0
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
    assert wrappers.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
