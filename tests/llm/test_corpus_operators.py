"""The corpus operators against plain versions of themselves, on small made-up texts.

The texts hold nulls, blanks, repeated rows, capitals, accents, control characters and
one long document; all of it is invented for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll import session
from tillroll.llm import (packing, quality_classifier, quality_rules, repeated_passages, shingle_join, source_mix,
                          text_blocks, token_counts, vector_links, warc, word_model)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, measures string, name string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, base = prose(60), prose(120).split()
    near = [" ".join([*base[:i * 9], "changed", *base[i * 9 + 1:]]) for i in range(8)]
    return [None, "", " \n\t ", "one two", "ONE two", "a b c d", "x" * 700, "<|endoftext|> it's  7,5 \x0b  é",
            *near, near[0], *(f"{prose(50)} {shared}\n{prose(50)}" for _ in range(6)), "la la la " * 100,
            "same line\nsame line\n| # $ %\n" * 20, prose(9000), *(prose(90) for _ in range(12))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b"][i % 2 + (i % 5 == 0)], "kept", "kept")
            for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[9], rows[9], (None, "no id", None, None, None, None)], SCHEMA).cache()


def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def multiset(rows):
    return Counter(map(tuple, rows))


def test_quality_counts_match_a_plain_count(docs):
    def plain(text):
        found, windows = WORD.findall(text), {}
        for i in range(len(found) - 2):
            windows.setdefault(tuple(found[i:i + 3]), []).append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                len(repeated))
    judged = quality_rules.judge(quality_rules.measure_text(docs.drop("measures")))
    m = [F.col(f"measures.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    assert multiset(judged.select("doc_id", *m).collect()) == multiset((d, *plain(t)) for d, t in texts(docs))
    assert not judged.where("base_failed and kept").count()


def test_junk_does_not_lift_the_fence_of_its_group(spark):
    # made-up shares of symbols, in thousandths: plain texts, a source of tables, and junk
    groups = {"plain": [0] * 300, "tables": [90 + i % 20 for i in range(40)], "spoiled": [0] * 24 + [300] * 16, "tiny": [0, 300, 350]}
    rows = [(source, n) for source, shares in groups.items() for n in shares]
    counts = dict(n_words=200, word_chars=1000, n_dup_lines=0, n_repeat_words=0, n_lines=10, n_capitals=10, n_marks=0)
    measured = spark.createDataFrame(rows, "source string, n long").select(
        F.lit("en").alias("lang"), "source", "n",
        F.struct(F.col("n").alias("n_symbols"), *(F.lit(v).cast("long").alias(k) for k, v in counts.items())).alias("measures"))
    judged = quality_rules.judge(measured).select("source", "n", "kept").collect()
    assert multiset(judged) == multiset((source, n, n < 300) for source, n in rows)


def test_shingle_links_match_all_pairs(docs):
    def shingles(text):
        found = WORD.findall("".join(c.lower() if c.isascii() else c for c in text))
        return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    sets = [(d, shingles(t)) for d, t in texts(docs) if d is not None]
    component = {d: d for d, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    linked = shingle_join.link_documents(docs).where("doc_id is not null")
    assert multiset(linked.collect()) == multiset((d, len(s), component[d]) for d, s in sets)


def test_repeated_passages_match_every_window(docs):
    data, length = [(d, t.encode()) for d, t in texts(docs)], 200
    windows = Counter(t[i:i + length] for _, t in data for i in range(len(t) - length + 1))
    def plain(text):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if windows[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        return len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()
    assert multiset(repeated_passages.repeat_summary(docs).collect()) == multiset((d, *plain(t)) for d, t in data)
    assert repeated_passages.remove_repeats(docs).columns == docs.columns


def test_token_counts_and_pieces_match_the_tokenizers(spark, docs):
    folder = os.environ["TOKENIZER_DIR"]
    counter = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    ids = lambda tokenizer, text: tokenizer.encode(text, add_special_tokens=False).ids
    expected = multiset((d, len(t.encode()), n := len(ids(counter, t)), n > 1024) for d, t in texts(docs))
    assert multiset(token_counts.count_tokens(docs).collect()) == expected

    words, expected = Tokenizer.from_file(f"{folder}/word_bpe_49k.json"), Counter()
    for d, t in texts(docs):
        all_ids = [*ids(words, t), 1]
        for i in range(0, len(all_ids), 4096):
            piece = all_ids[i:i + 4096]
            expected[d, i // 4096, i, len(piece), b"".join(x.to_bytes(4, "little") for x in piece)] += 1
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert multiset((*r[:4], bytes(r.ids)) for r in packed) == expected
    end = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end[r.sequence_id] and r.offset + r.length <= 4096
        end[r.sequence_id] += r.length


def test_special_tokens_in_capitals_are_plain_text():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    known, tokenizer = packing.WordIds(path), Tokenizer.from_file(path)
    for text in ("Made up: <|ENDOFTEXT|> And", "a<|EndOfText|>,\tB, c.", "<|endoftext|> X"):  # made up for this test
        ids = np.frombuffer(b"".join(known[w] for w in packing.small_words(text)), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_mix_reaches_its_targets(spark):
    sizes = [(i, ["a", "b", None][i % 3], 10 + i % 7) for i in range(3000)]
    rows = spark.createDataFrame(sizes, "draw_id long, source string, size long").withColumn("quality_weight", F.lit(1.0))
    for r in source_mix.mix(rows, (3, 1, 2)).groupBy("source", "source_size", "target").agg(
            F.sum("taken").alias("taken"), F.max(F.col("taken") / F.col("size")).alias("most")).collect():
        assert abs(r.taken - r.target) <= 10 and r.most <= 2


def test_vector_links_match_all_pairs(spark):
    rng = random.Random(3)
    base = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(30)]
    rows = [(i, [x + rng.gauss(0, 0.15) for x in base[i % 30]]) for i in range(200)]
    rows += [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, rows[0][1]), (204, [2 * x for x in rows[1][1]])]
    usable = [(i, v) for i, v in rows if v and any(v) and v[0] == v[0]]
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5
    links = {i: [j for j, w in usable if j != i and cosine(v, w) >= 0.95] for i, v in usable}
    component = {i: i for i, _ in rows}
    for _ in range(20):
        for i, others in links.items():
            component[i] = min(component[j] for j in (i, *others))
    found = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert multiset(found.collect()) == multiset(
        (i, len(links.get(i, ())), component[i], component[i] == i) for i, _ in rows)


def test_archives_round_trip(spark, scratch):
    big = "<p>é</p>" * 200
    pages = [(1, "http://a.example/1", big), (2, "http://a.example/2", big), (3, None, None), (4, "u", "small"), (5, "u", "small")]
    records = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch + "/warc")
    found = {r.record_id: (r.warc_type, r.refers_to, r.payload_length, r.payload and r.payload.decode()) for r in records.collect()}
    assert found["<urn:page:1>"] == ("revisit", "<urn:page:2>", len(big.encode()), None)
    assert found["<urn:page:2>"] == ("response", None, len(big.encode()), big)
    assert found["<urn:page:4>"][3] == found["<urn:page:5>"][3] == "small"
    assert records.where("warc_type = 'revisit'").count() == 1


def test_models_beat_simple_rules_on_held_out_texts(spark, data_root):
    sf = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    right = (quality_classifier.document_quality(spark, sf).where("held_out").join(labels, "doc_id")
             .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0])
    assert right > 0.95
    score, base = word_model.document_scores(spark, sf).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_a_rare_kind_of_text_gets_a_class_of_its_own(spark):
    # made-up texts of two vocabularies; the rare one is 8 texts of 6,008, and stands after a long common beginning
    common = lambda i, n: " ".join(f"c{(i * 7 + j * j) % 50}" for j in range(n))
    rare = lambda i: " ".join(f"r{(i + j) % 40}" for j in range(3000))
    texts = [(i, common(i, 60)) for i in range(6000)] + [(6000 + i, f"{common(i, 1000)} {rare(i)}") for i in range(8)]
    classes = word_model.find_classes(spark.createDataFrame(texts, "doc_id long, text string"))
    data, offsets = text_blocks.text_bytes(pa.array([common(1, 60), rare(1)]))
    *_, names, rows = word_model._named_words(data, offsets)
    slots = word_model._class_slots(names)
    of_common, of_rare = np.stack([text_blocks.row_sums(of_class[slots], rows) for of_class in classes.T]).argmax(0)
    assert of_common != of_rare
    assert np.exp(classes[slots[rows[1]:], of_rare]).mean() > 0.01


def test_the_order_of_words_counts(spark):
    # made-up texts in which each word follows from the one before, and one text with the same words in another order
    chain = lambda i: [f"w{(i + 7 * j) % 60}" for j in range(40)]
    texts = [(i, " ".join(chain(i))) for i in range(300)] + [(1000, " ".join(chain(5))), (1001, " ".join(sorted(chain(5))))]
    scored = word_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") < 1000)
    rows = {r.doc_id: r for r in scored.where("doc_id >= 1000").collect()}
    assert rows[1000].base_score == pytest.approx(rows[1001].base_score)
    assert rows[1000].score > rows[1001].score / 2 > rows[1000].base_score


def test_word_model_counts_match_a_plain_count(docs):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    rows = [(i, [*WORD.findall(t.translate(lower)), "\n"]) for i, t in texts(docs)]
    seen = Counter(w for i, found in rows if i is not None and i % 3 for w in found)
    size, distinct = sum(seen.values()), len(seen)
    base = lambda found: sum(math.log10((seen[w] + 0.1) / (size + 0.1 * (distinct + 1))) for w in found)
    training = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))
    scored = word_model.score_texts(docs, training).collect()
    assert multiset((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in scored) == multiset(
        (i, len(found), sum(seen[w] > 0 for w in found), size, round(base(found), 6)) for i, found in rows)
    assert all(r.score < 0 for r in scored)
    assert word_model.score_texts(docs.limit(0), training).count() == 0
    assert word_model.score_texts(docs, F.lit(False)).where("n_known = 0 and train_tokens = 0").count() == len(rows)


def test_stages_run_on_odd_and_empty_tables(spark, docs):
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, table, "")
            assert name == "packing" or found.columns == docs.columns
            found.count()


def test_keys_of_a_document_stay_few_in_a_large_corpus():
    sizes = np.bincount([5, 6, 7, 8, 9, 9, 10], minlength=64)
    rare = np.arange(1, 5000) ** 0.5
    small, large = (shingle_join.choose_boundary((4 * np.log2(1 + rare * times)).astype(np.uint8), sizes * times)
                    for times in (1, 1000))
    assert large <= 48 and small <= 48


def test_unlike_sets_of_one_list_make_no_pairs():
    rng = np.random.default_rng(5)
    common = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    sets = [np.unique(np.append(common, rng.integers(0, 1 << 63, 40, dtype=np.uint64))) for _ in range(200)]
    sets.append(np.append(sets[0][1:], np.uint64(1)))
    batch = pa.RecordBatch.from_pydict({
        "key": pa.array([1] * 201), "set": pa.array(range(201)), "size": pa.array([100] * 201, pa.int32()),
        "place": pa.array([0] * 201, pa.int32()), "component": pa.array(range(201)),
        "outline": pa.array([shingle_join._outline(s) for s in sets])})
    pairs = [tuple(row.values()) for part in shingle_join._unsettled_pairs(iter([batch])) for row in part.to_pylist()]
    assert pairs == [(0, 200)]


def test_vectors_meet_in_waves(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "TILE", 16)
    monkeypatch.setattr(vector_links, "FEWEST_TILES", 64)
    written, saved = [], vector_links.saved
    monkeypatch.setattr(vector_links, "saved", lambda df, name: written.append(name) or saved(df, name))
    vectors = np.random.default_rng(3).normal(size=(120, 12))
    vectors[60:] = vectors[:60] + 0.1 * vectors[60:]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(1) - 1
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vector_links.link_vectors(rows).collect()}
    assert [found[i] for i in range(120)] == expected.tolist()
    assert written.count("vector-links") > 2


def test_long_texts_reach_tasks_in_small_batches(spark, docs, monkeypatch):
    set_before, used = spark.conf.get(session.BATCH_BYTES, None), []
    spark.conf.unset(session.BATCH_BYTES)
    for module in shingle_join, repeated_passages:
        saved = module.saved
        monkeypatch.setattr(module, "saved", lambda df, name, saved=saved: (
            used.append(spark.conf.get(session.BATCH_BYTES, None)), saved(df, name))[1])
    shingle_join.link_documents(docs.limit(20))
    repeated_passages.find_repeats(docs.limit(20))
    assert len(used) > 3 and set(used) == {"4m"}
    assert spark.conf.get(session.BATCH_BYTES, None) is None
    if set_before is not None:
        spark.conf.set(session.BATCH_BYTES, set_before)


def test_frequent_words_outlive_rare_ones():
    known = packing.WordIds(token_counts.vocabulary_path("word_bpe_49k.json", None), remembered=4)
    ids = known[b"the"]
    for k in range(30):
        known[b"word%d" % k]
        assert known[b"the"] is ids and len(known) + len(known.older) <= 8


def test_packing_tasks_take_pieces_by_their_ids(spark):
    # made-up texts of 200 ids and an end mark each
    texts = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), 200).alias("text"))
    tasks = (packing.pack_texts(texts, task_tokens=10_000)
             .groupBy(F.shiftright("sequence_id", 40)).agg(F.sum("length").alias("ids")).collect())
    assert sum(r.ids for r in tasks) == 400 * 201 and max(r.ids for r in tasks) < 20_000
