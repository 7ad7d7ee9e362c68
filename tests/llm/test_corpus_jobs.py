"""Each corpus job against a plain computation over small, odd tables."""

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from litmine.llm import (decontamination, mixing, near_duplicates, personal_data, quality, queries, repeated_lines, sharding,
                         token_counts, token_files, top_k)
from reference_spans import base_spans

DOCS = "doc_id long, text string, source string, score double, items string, size string"


def documents(spark, rows):
    """Rows of (doc_id, text, source) with further columns whose names clash with those that jobs add."""
    return spark.createDataFrame([(i, t, s, 9.0, "x", "y") for i, t, s in rows], DOCS)


def odd_rows(seed=3):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    bases = [rng.choices(words, k=60) for _ in range(4)]
    rows = [(None, None, None), (1, "", "a"), (2, " \n\t ", None), (3, "one two", "a"), (4, "ONE  two", "b"), (4, "ONE  two", "b"),
            (None, "one two", "b"), (5, "x" * 30_000, "a"), (6, "é " * 9_000, "c")]
    for i in range(10, 90):
        text = list(rng.choice(bases))
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(60)] = rng.choice(words)
        rows.append((i, " ".join(text), rng.choice(["a", "a", "b", None])))
    return rows


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicate_groups(spark, width, percent):
    rows = odd_rows()
    sets = [shingles(t, width) for _, t, _ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    found = near_duplicates.near_duplicates(documents(spark, rows), width, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == Counter(
        (r[0], len(s), first[g]) for r, s, g in zip(rows, sets, group))
    left = near_duplicates.without_near_duplicates(documents(spark, rows), width=width, percent=percent).collect()
    assert len(left) == len({g for g in group})


def test_benchmark_words(spark):
    rows = odd_rows() + [(200, "a b, C d e f g h i j k l m", "a"), (201, "so short item so", None)]
    items = [(1, "x a b c d e f g h i j k"), (2, "short ITEM"), (3, None), (4, rows[20][1]), (4, rows[20][1]), (None, "--"), (10, rows[21][1] + " q")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = []
    for doc_id, text, _ in rows:
        words, hit, names = split(text), set(), set()
        for name, item in items:
            item = split(item)
            size = min(10, len(item))
            for i in range(len(item) - size + 1 if size else 0):
                for j in range(len(words) - size + 1):
                    if words[j:j + size] == item[i:i + size]:
                        hit.update(range(j, j + size))
                        names.add(str(name))
        expected.append((doc_id, len(words), len(hit), tuple(sorted(names))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (16_000_000, 50):
        found = decontamination.mark_benchmark_words(documents(spark, rows), benchmark, block_bytes=block_bytes).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == Counter(expected)


def test_short_benchmark_items_reject_no_documents(spark, tmp_path):
    items = [(1, "the"), (2, "in the north"), (3, "a b c d e f g h i j k"), (4, "b c d e f g h i j")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, "the river in the north", "a"), (2, "x b c d e f g h i j k", "a"), (3, "a b c d e f g h i the j k", "a"),
            (4, "x b c d e f g h i j the", "a"), (5, None, "a")]
    docs = documents(spark, rows)
    left = corpus_pipeline.clean_documents(spark, docs, str(tmp_path))
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 3, 4, 5]


def test_mixed_sources_meet_their_targets(spark):
    rows = odd_rows() + [(300 + i, "word " * (1 + i % 7), "b") for i in range(300)]
    docs = documents(spark, rows)
    size = F.regexp_count("text", F.lit(queries.WORD))
    weights = spark.createDataFrame([("a", 3), ("b", 1), ("b", 1), (None, 2)], "source string, weight long")
    found = mixing.mixed_documents(docs, size, weights, share=1.5).collect()
    assert len(found) == len(rows) and max(r.copies for r in found) <= 2
    for source in ("a", "b", None):
        own = [r for r in found if r.source == source]
        taken = sum(r.copies * r["size"] for r in own)
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(taken - own[0].target) <= max(r["size"] for r in own)
    assert all(r.copies == 0 for r in found if r.source == "c")


def test_token_files_and_counts(spark, tokenizer, tmp_path):
    rows = [r for r in odd_rows() if r[0] != 4] + [(7, "a<|endoftext|> b", None)]
    docs, plain = documents(spark, rows), Tokenizer.from_file(tokenizer)
    token_files.write_token_ids(docs, str(tmp_path / "ids"), tokenizer, block_ids=1000)
    found = sorted(token_files.read_documents(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    ids = {t or "": plain.encode(t or "", add_special_tokens=False).ids for _, t, _ in rows}
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter(
        (i, len(ids[t or ""]) + 1, zlib.crc32(np.array(ids[t or ""] + [0], "<u4").tobytes())) for i, t, _ in rows)
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:k]) for k in range(len(found))]
    blocks = sorted(token_files.read_token_ids(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    stream = np.concatenate([r.ids for r in blocks]).astype("<u4")
    assert all(zlib.crc32(stream[r.start:r.start + r.n_tokens].tobytes()) == r.ids_crc32 for r in found)
    for _ in range(2):
        counted = token_counts.count_tokens(docs, tokenizer, str(tmp_path / "cache")).collect()
        assert Counter((r.doc_id, r.n_tokens) for r in counted) == Counter((i, len(ids[t or ""])) for i, t, _ in rows)
        assert spark.read.parquet(str(tmp_path / "cache")).count() == len(ids)


def test_shards_and_slots(spark):
    rows = odd_rows() + [(400 + i, "same text", "a") for i in range(800)]
    docs = (documents(spark, rows).repartition(3).select("doc_id", (F.length(F.coalesce("text", F.lit(""))) + 1).alias("bytes"))
            .where("bytes < 1000").withColumn("row", F.monotonically_increasing_id()).cache())
    total = docs.agg(F.sum("bytes")).first()[0]
    placed = sharding.kd_tree_shards(docs, [F.log2("bytes"), F.col("doc_id")], F.col("bytes"), F.col("row"), total / 5)
    found = sharding.with_slots(placed, F.col("row")).collect()
    assert len(found) == docs.count()
    for shard in range(5):
        own = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["bytes"] for r in own) - total / 5) < 1000


def test_top_inner_products(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (300, 12)).tolist() + [[1] * 12] * 60 + [[5]]
    rows = [(i // 2 if i > 350 else i, v, i) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>, row long")
    found = top_k.top_inner_products(frame, F.col("vec_id") % 20 == 0, k=7, block=8, shard=100).collect()
    wide = np.array([v + [0] * (12 - len(v)) for v in vectors])
    expected = []
    for i, _, row in rows:
        if i % 20 == 0:
            order = sorted((-int(wide[row] @ wide[r]), j, r) for j, _, r in rows if r != row)[:7]
            expected += [(i, k + 1, j, -s) for k, (s, j, _) in enumerate(order)]
    assert Counter(map(tuple, found)) == Counter(expected)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_top_inner_products_of_large_components(spark, adaptive):
    # Scores beyond 2**53, and as many tasks as the session has shuffle partitions.
    rng = np.random.default_rng(2)
    vectors = [[int(x) for x in v] for v in rng.integers(-2 ** 28, 2 ** 28, (60, 8))]
    vectors += [v[:-1] + [v[-1] + 1] for v in vectors]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>").withColumn("row", F.col("vec_id"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        found = top_k.top_inner_products(frame, F.col("vec_id") % 20 == 0, k=5, block=4, shard=50).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    expected = []
    for i in range(0, len(vectors), 20):
        order = sorted((-sum(a * b for a, b in zip(vectors[i], v)), j) for j, v in enumerate(vectors) if j != i)[:5]
        expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(order, 1)]
    assert sorted(map(tuple, found)) == expected


def test_boilerplate_lines(spark):
    sites = [f"s{i % 9}" for i in range(40)]
    rows = [(i, f"own line {i}\n Cookie notice \n\nshared by few" if i % 9 < 3 else f"own line {i}\ncookie NOTICE", s) for i, s in enumerate(sites)]
    rows += [(50, None, "s1"), (51, "", None), (52, "cookie notice", None), (52, "cookie notice", None)]
    docs = documents(spark, rows).withColumnRenamed("source", "site")
    found = {(r.doc_id, r.text, r.n_removed) for r in repeated_lines.without_boilerplate(docs, min_sites=9).collect()}
    assert found == {(i, None if t is None else "\n".join(x for x in t.split("\n") if x.strip().lower() != "cookie notice"),
                      int("cookie" in (t or "").lower())) for i, t, _ in rows}


def test_boilerplate_lines_with_other_line_ends(spark):
    texts = [f"own {i}\r\n\r\n\tNotice\r\nend {i}" if i % 2 else f"own {i}\n\nnotice\u00a0\nend {i}" for i in range(6)]
    docs = documents(spark, [(i, t, f"s{i}") for i, t in enumerate(texts)]).withColumnRenamed("source", "site")
    found = {r.doc_id: (r.text, r.n_removed) for r in repeated_lines.without_boilerplate(docs, min_sites=6).collect()}
    assert found == {i: (f"own {i}\r\n\r\nend {i}" if i % 2 else f"own {i}\n\nend {i}", 1) for i in range(6)}
    found = repeated_lines.without_boilerplate(docs, min_sites=3).collect()
    assert all(r.n_removed == 1 for r in found)


def test_quality_on_unseen_documents(spark):
    rng = random.Random(2)
    words = lambda: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(40)]
    good = [(i, " ".join(words())) for i in range(0, 400, 2)]
    bad = [(i, "!! ".join(words()).upper()) for i in range(1, 400, 2)]
    docs = documents(spark, [(i, t, None) for i, t in good + bad] + [(None, None, None)])
    labels = spark.createDataFrame([(i, (i + 1) % 2) for i in range(200)] + [(3, 1), (None, 1), (5, None)], "doc_id long, quality int")
    scored = quality.quality_scores(docs, quality.train_quality_model(docs, labels)).collect()
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 401
    right = [(r.score >= quality.THRESHOLD) == (r.doc_id % 2 == 0) for r in scored if r.doc_id is not None and r.doc_id >= 200]
    assert sum(right) >= 0.98 * len(right)


def test_quality_features_of_text_without_spaces():
    forms, start = quality.WordForms(), "漢" * 40
    shapes = lambda rest: set(quality.features(start + rest, forms)) & set(quality.features("字" * 40 + rest.replace("漢", "字"), forms))
    assert shapes("漢漢99漢漢") != shapes("漢漢!!漢漢")


def test_personal_data_spans(spark):
    # All data made up for the test.
    rng = random.Random(1)
    parts = ["1", "24", "0", "255", "4111", ".", " ", "-", "+", "@", "a", "b.c", "%", "_", "(", "é", "😀", "", "10.0.0.1",
             "4111 1111 1111 1111", "\n"]
    texts = [None, "", "SSN: 123-45-6789.", "5" * 20_000] + ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert [f"{s.kind}:{s.start}:{s.end}" for s in found[i].base] == base_spans(text), text
    assert [tuple(s) for s in found[2].further] == [("ssn", 5, 16)]


def test_personal_data_in_loose_forms(spark):
    # All data made up for the test.
    cases = [("contact: Maria Lopez", "name", "Maria Lopez"), ("Yesterday Maria Lopez left.", "name", "Maria Lopez"),
             ("The patient Olga Petrova left.", "name", "Olga Petrova"), ("Call (509) 555-6973 now", "phone", "(509) 555-6973"),
             ("or 509-555-6973.", "phone", "509-555-6973"), ("SSN 123 45 6789", "ssn", "123 45 6789"),
             ("maria (at) example (dot) com", "email", "maria (at) example (dot) com"), ("host 2001:db8::17 is up", "ip", "2001:db8::17"),
             ("IBAN GB29 NWBK 6016 1331 9268 19", "iban", "GB29 NWBK 6016 1331 9268 19"),
             ("on 05/06/2019 at 12:30:45", None, None), ("New York and Dear Sir", None, None), ("No 4183418637171908", None, None),
             ("a 1990 1991 b", None, None), ("Maria left.", None, None)]
    usual = [(100 + i, f"x +1 (509) 555-{i:04} y a{i}@example.com z 4183418637171908 1990 1991", None) for i in range(200)]
    for more in ([], usual):
        docs = documents(spark, [(i, t, None) for i, (t, _, _) in enumerate(cases)] + more)
        found = {r.doc_id: [tuple(s) for s in r.further] for r in personal_data.personal_data(docs).collect()}
        for i, (text, kind, value) in enumerate(cases):
            assert found[i] == ([(kind, text.index(value), text.index(value) + len(value))] if kind else []), text
        assert not any(found[i] for i, _, _ in more)


def test_personal_data_in_one_long_text(spark):
    # All data made up for the test: 40,000 addresses and 20,000 phone numbers in one text.
    text = " ".join(f"10.{i % 250}.{i % 199}.{i % 7}" + (f" +1 509 555 {i % 10_000:04}" if i % 2 else "") for i in range(40_000))
    docs = documents(spark, [(1, text, None), (2, text[:5_000] + " Mrs Olga Petrova", None)])
    began = time.monotonic()
    found = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    assert time.monotonic() - began < 60, "time must not grow with the square of the matches"
    assert [f"{s.kind}:{s.start}:{s.end}" for s in found[1].base] == base_spans(text)
    assert found[1].further == [] and [s.kind for s in found[2].further] == ["name"]


def test_empty_tables(spark, tokenizer, tmp_path):
    docs = documents(spark, [])
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.without_near_duplicates(docs).isEmpty()
    assert decontamination.mark_benchmark_words(docs, nothing).isEmpty()
    weights = spark.createDataFrame([], "source string, weight long")
    assert mixing.mixed_documents(docs, F.length("text"), weights).isEmpty()
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.quality_scores(docs, quality.train_quality_model(docs, labels)).isEmpty()
    assert personal_data.personal_data(docs).isEmpty()
    assert repeated_lines.without_boilerplate(docs.withColumnRenamed("source", "site"), 3).isEmpty()
    assert token_counts.count_tokens(docs, tokenizer, str(tmp_path / "cache")).isEmpty()
    token_files.write_token_ids(docs, str(tmp_path / "ids"), tokenizer)
    assert token_files.read_documents(spark, str(tmp_path / "ids")).isEmpty()
    numbers = docs.select("doc_id", F.lit(1).alias("bytes"), F.lit(1).alias("row"))
    assert sharding.with_slots(sharding.kd_tree_shards(numbers, [F.col("doc_id")], F.col("bytes"), F.col("row"), 10), F.col("row")).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>, row long")
    assert top_k.top_inner_products(vectors, F.col("vec_id") % 2 == 0).isEmpty()


def test_equal_texts_share_a_shard(spark):
    # Many rows of one size and one position: groups of copies, and one group that is too heavy for a shard.
    rows = [(i, f"g{i % 60}" if i < 900 else "heavy", 10, "a", "b") for i in range(1500)]
    docs = spark.createDataFrame(rows, "row long, text string, size long, position string, weight string")
    found = sharding.kd_tree_shards(docs, [F.log2("size")], F.col("size"), F.col("row"), 15_000 / 5, F.xxhash64("text")).collect()
    shards = {}
    for r in found:
        assert (r.position, r.weight) == ("a", "b")
        shards.setdefault(r.text, set()).add(r.shard)
    sizes = Counter(r.shard for r in found)
    assert all(len(s) == 1 for t, s in shards.items() if t != "heavy") and len(shards["heavy"]) > 1
    assert len(sizes) == 5 and max(sizes.values()) - min(sizes.values()) <= 30


def test_stages_keep_clashing_columns(spark, tmp_path):
    # Documents made up for the test, with columns named like those that the stages add.
    names = ["score", "size", "target", "copies", "copy", "items", "n_words"]
    rows = [(i, f"Plain words of text number {i}, long enough to tell it from others {i * 7}.", "ab"[i % 2], *[f"{n}{i}" for n in names]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, i % 2) for i in range(0)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q", "a passage of ten words that stands in none of them")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns and {tuple(r) for r in left.collect()} <= set(rows) and not left.isEmpty(), name
