"""The text operators against plain Python on small, odd rows that are made up here."""

import base64
import collections
import hashlib
import itertools
import math
import os
import random
import re
import zlib

import pytest

import corpus_pipeline
from stowage.llm import byte_bpe, exact, language, mixing, near, perplexity, quality_rules, repeats, token_counts, warc

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _row string, hash string, start int, slot int"
WORDS = "the quick brown fox jumps over a lazy dog while seven grey cats watch from the old stone wall and say nothing at all".split()


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice("aeiou") for _ in range(n)) + "."


ROWS = [
    (1, prose(1, 120), "en"),
    (2, prose(1, 120).replace(" ", "\n", 3), "en"),
    (3, prose(1, 120) + " one more", "en"),
    (4, prose(4, 300), "en"),
    (5, None, None),
    (6, "", "en"),
    (7, " \t\n", "de"),
    (None, prose(4, 300), "en"),
    (8, "$$$ 123", None),
    (9, "kurz und gut", "de"),
    (9, "kurz und gut", "de"),
    (10, prose(10, 5000), "en"),
    (11, prose(11, 60) + "\n" + prose(4, 300)[50:900] + "é漢🙂", "en"),
]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Nulls, repeats, empty and long texts, and columns named like those that the operators use."""
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    rows = [(i, t, lang, None if i == 4 else f"s{(i or 0) % 3}", 0, "x", "y", 1, 2) for i, t, lang in ROWS]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "nothing")
    docs.where("false").write.parquet(path)
    return spark.read.schema(docs.schema).parquet(path)


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.fixture()
def changing_cores(spark):
    """Before every write, Spark believes to have another number of cores, as when executors come and go."""
    from pyspark.sql.readwriter import DataFrameWriter

    setting, write, cores = "spark.sql.leafNodeDefaultParallelism", DataFrameWriter.parquet, itertools.cycle([1, 2, 3, 5])

    def changed(self, *args, **kwargs):
        spark.conf.set(setting, str(next(cores)))
        return write(self, *args, **kwargs)

    DataFrameWriter.parquet = changed
    yield
    DataFrameWriter.parquet = write
    spark.conf.unset(setting)


def test_changing_cores_lose_no_documents(spark, scratch, changing_cores):
    """Every third text is a copy of another; the files are small enough to be cut differently each time."""
    rows = spark.range(6000).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(1, 40), i -> sha2(concat(id div 3 * if(id % 3 = 0, 0, 1), '-', i), 256))) as text", "concat('s', id % 3) as source")
    rows.repartition(5).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    copies = {r.doc_id: r.keep_id for r in exact.exact_duplicates(docs).collect()}
    same = {i: 0 if i % 3 == 0 or i < 3 else i - i % 3 + 1 for i in range(6000)}
    assert copies == same
    assert {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()} == same
    kept = {r.doc_id for r in repeats.remove_repeats(docs).where("n_removed = 0").collect()}
    assert kept == set()
    assert {r.doc_id for r in mixing.mixed(docs).collect()} == set(range(6000))
    chunks = warc.read_archives(warc.write_archives(docs.withColumnRenamed("doc_id", "page_id"), f"{scratch}/warc", uri="source", payload="text"))
    assert chunks.where("last and record_type = 'response'").count() == len(set(same.values()))


def test_exact_duplicates(docs, monkeypatch):
    groups = collections.defaultdict(list)
    for i, text, _ in ROWS:
        groups[bare(text)].append((-len(text or ""), i is None, i or 0, i))
    expected = sorted((str(i), str(min(groups[bare(t)])[3]), len(groups[bare(t)])) for i, t, _ in ROWS)
    for weak in (False, True):
        if weak:  # hashes that collide must not join different texts
            monkeypatch.setattr(exact, "_hash", lambda *keys: exact.F.xxhash64(*keys) % 2)
        found = exact.exact_duplicates(docs, block_chars=100).collect()
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == expected
        assert sum(r.kept for r in found) == len(groups)
    kept = exact.without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_near_duplicates(docs):
    found = {r.doc_id: r for r in near.near_duplicates(docs).collect()}
    assert found[1].class_id == found[2].class_id == found[3].class_id == 1
    assert found[None].class_id == 4 and not found[None].kept
    assert found[5].class_id == found[6].class_id == found[7].class_id == 5
    assert found[9].class_size == 2 and found[10].class_size == found[11].class_size == 1
    assert near.without_near_duplicates(docs).columns == docs.columns


def test_large_buckets_are_compared_in_blocks(docs, monkeypatch):
    whole = sorted((str(r.doc_id), r.class_id) for r in near.near_duplicates(docs).collect())
    monkeypatch.setattr(near, "BLOCK", 1)
    assert sorted((str(r.doc_id), r.class_id) for r in near.near_duplicates(docs).collect()) == whole


def test_short_texts_with_colliding_hashes_are_no_copies(spark, scratch):
    """The shingles of the first two texts have the same 32-bit hash."""
    texts = ["item 43986", "item 165482", "Item  43986"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{scratch}/docs")
    found = {r.doc_id: r.class_id for r in near.near_duplicates(spark.read.parquet(f"{scratch}/docs")).collect()}
    assert found == {0: 0, 1: 1, 2: 0}


def test_dart_signatures_estimate_weighted_similarity():
    np = near.np
    a, b = np.array([1.0, 2, 3, 0.5, 7]), np.array([2.0, 1, 3, 1.5, 4])
    elements = np.tile(np.arange(5, dtype=np.uint32), 2)
    times = near.dart_signatures(elements, np.concatenate([a, b]), np.array([5, 5]), 20000)
    assert abs((times[0] == times[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.02


@pytest.mark.parametrize("many", [1000, 1])
def test_repeated_strings(docs, monkeypatch, many):
    monkeypatch.setattr(repeats, "MAX_TEXTS", many)
    texts = [(t or "").encode() for _, t, _ in ROWS]
    seen = collections.Counter(t[k : k + 200] for t in texts for k in range(len(t) - 199))
    expected = []
    for (i, _, _), t in zip(ROWS, texts, strict=True):
        gone = {b for k in range(len(t) - 199) if seen[t[k : k + 200]] > 1 for b in range(k, k + 200)}
        kept = bytes(c for k, c in enumerate(t) if k not in gone)
        expected.append((str(i), len(t), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest()))
    found = repeats.remove_repeats(docs).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == sorted(expected)


def test_byte_bpe_matches_the_library(docs):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    own = byte_bpe.Encoding(ranks)
    r = random.Random(1)
    for n in [*range(60), 3000, 20000]:
        text = "".join(r.choices("aabbth e's\t\n\x1c\x85 1½é漢🙂!#<|endoftext|>", k=n))
        assert list(own.encode(text)) == library.encode_ordinary(text) and own.decode(own.encode(text)) == text.encode()
    assert list(own.encode("ab" * 9000)) == library.encode_ordinary("ab" * 9000)
    decoded = byte_bpe.decode_texts(byte_bpe.encode_texts(docs, path), path).select("text", "decoded").collect()
    assert all(bytes(row.decoded) == (row.text or "").encode() for row in decoded)
    found = byte_bpe.round_trip(docs, path, with_ids=True).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in found) == sorted((str(i), len(library.encode_ordinary(t or ""))) for i, t, _ in ROWS)
    assert all(r.ids_sha256 == hashlib.sha256(" ".join(map(str, r.ids)).encode()).hexdigest() for r in found)


def test_token_counts_are_cached(docs, scratch):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = sorted((str(i), len((t or "").encode()), len(pieces.encode(t or ""))) for i, t, _ in ROWS)
    for cached in (False, True):
        found = token_counts.count_tokens(docs, path, scratch).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == expected
        assert {r.cached for r in found} == {cached}


def test_quality_rules(docs):
    found = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    assert found[4].kept and found[4].n_words == 300
    assert found[5].base_failed and not found[5].kept and found[5].n_words == 0
    assert found[8].n_symbols == 3 and found[8].word_chars == 6


def test_quality_rules_clean_lines_first(spark):
    text = "\n".join([prose(1, 60), "Home | News | Shop | About", prose(2, 60), prose(2, 60)])
    menu = "\n".join(["Home | News | Shop | About"] * 20 + [prose(3, 60)])
    rows = quality_rules.apply_rules(spark.createDataFrame([(1, text), (2, menu)], "doc_id int, text string")).collect()
    assert rows[0].n_dup_lines == 1 and "Home" not in rows[0].clean_text and prose(1, 60) in rows[0].clean_text
    assert rows[0].n_repeat_words == 120 and rows[0].base_failed is True
    assert not rows[1].kept


def test_language_held_out_accuracy(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language.identify(table).where("held_out").join(table.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.98 * len(found)


def test_a_text_has_the_same_language_alone_and_in_any_company(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.train(table)
    texts = ["de la", "un", "la casa", "der", "the end"]

    def scored(values):
        rows = spark.createDataFrame([(v,) for v in values], "text string").coalesce(1)
        return {r.text: tuple(r.found) for r in rows.select("text", language.predict(model, language.F.col("text"), spark).alias("found")).collect()}

    alone = {t: scored([t])[t] for t in texts}
    assert scored([x for t in texts for x in (t, "zebra", t, "ñandú")]).items() >= alone.items()


def test_archives_are_read_by_several_tasks(spark, scratch):
    spark.range(40).selectExpr("id as page_id", "'u' as url", "repeat('x', 200) || id as html").repartition(8).write.parquet(f"{scratch}/pages")
    spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 30))
    try:
        archives = warc.write_archives(spark.read.parquet(f"{scratch}/pages"), f"{scratch}/warc")
        tasks = warc.read_archives(archives).select(warc.F.spark_partition_id().alias("task"), "record_id")
        assert tasks.count() == 40 and archives.count() > 2 and tasks.select("task").distinct().count() > archives.count() / 2
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_language_of_odd_texts(docs):
    found = {r.doc_id: r for r in language.identify(docs).collect()}
    assert {found[i].lang_pred for i in (5, 6, 7, 8)} == {"und"} and found[10].lang_pred == "en"
    assert language.with_known_language(docs).columns == docs.columns


def earliest_deadline_first(shares):
    """The source of each slot of a cycle, by going through the slots one at a time."""
    cycle, placed, order = sum(shares.values()), dict.fromkeys(sorted(shares), 0), []
    for slot in range(cycle):
        free = [(-(-(k + 1) * cycle // shares[s]), s) for s, k in placed.items() if k < shares[s] and k * cycle // shares[s] <= slot]
        order.append(min(free)[1])
        placed[order[-1]] += 1
    return order


@pytest.mark.parametrize("shares", [{"a": 5, "b": 3, "c": 1, "d": 90}, {"a": 1}, {f"s{i:03}": 1 + i * i % 37 for i in range(150)}])
def test_a_cycle_goes_by_earliest_deadline(spark, shares):
    slots = mixing.cycle(spark.createDataFrame(list(shares.items()), "source string, share int")).orderBy("slot").collect()
    assert [r.source for r in slots] == earliest_deadline_first(shares)
    placed = collections.Counter()
    for slot, r in enumerate(slots):
        assert (r.slot, r.k) == (slot, placed[r.source])
        placed[r.source] += 1
        assert all(abs(placed[s] - (slot + 1) * n / len(slots)) < 1 for s, n in shares.items())


def test_mixing_leaves_nothing_out(spark, docs, nothing):
    assert mixing.schedule(nothing).isEmpty()
    found = mixing.schedule(docs, {"s0": 0.9, "s1": 0.1}, block_bytes=500).collect()
    assert len(found) == len(ROWS) and len({(r.slot, r.source) for r in found}) == len({r.slot for r in found})
    whole = mixing.mixed(docs)
    assert whole.columns == docs.columns and whole.exceptAll(docs).isEmpty() and docs.exceptAll(whole).isEmpty()


@pytest.mark.parametrize("small", [8, 1500])
def test_mixing_keeps_to_exact_weights(spark, scratch, small):
    """Over thousands of slots, and with more sources than a thousand; every text fills a block."""
    weights = {"big": 0.3} | {f"s{i}": 0.7 / small for i in range(small)}
    source = f"if(id < 1800, 'big', concat('s', id % {small}))"
    spark.range(6000).selectExpr("id as doc_id", "repeat('x', 10) as text", f"{source} as source").write.parquet(f"{scratch}/docs")
    found = mixing.schedule(spark.read.parquet(f"{scratch}/docs"), weights, block_bytes=10).where("slot < 4000").orderBy("slot").collect()
    placed = collections.Counter()
    for r in found:
        placed[r.source] += 1
        # A cycle has 2 ** 17 slots, so over 4000 slots a share is at most a thirtieth of a block off its weight.
        assert abs(placed[r.source] - (r.slot + 1) * weights[r.source]) < 1 + 4000 / mixing.CYCLE
    assert abs(placed["big"] - 1200) < 1 + 4000 / mixing.CYCLE


def test_tokens_can_be_put_in_mixture_order(spark, scratch):
    """Later files are larger here, and larger files are read first."""
    docs = spark.range(600).selectExpr("id as doc_id", "repeat(sha2(string(id), 256), int(id / 100) * 20 + 1) as text")
    docs.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id").write.option("maxRecordsPerFile", 40).parquet(f"{scratch}/mixed")
    corpus_pipeline.encode(spark, spark.read.parquet(f"{scratch}/mixed"), scratch).write.parquet(f"{scratch}/tokens")
    tokens = spark.read.parquet(f"{scratch}/tokens")
    assert [r.doc_id for r in tokens.select("doc_id").collect()] != list(range(600))
    assert [r.doc_id for r in tokens.orderBy("position").select("doc_id").collect()] == list(range(600))


def test_warc_round_trip(spark, scratch):
    long = "é<p>" * 50_000
    pages = [(3, "http://a", long), (2, "http://b c", long), (1, "http://c", "short"), (4, None, "short"), (5, "u", None), (None, "u", long)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2).write.parquet(f"{scratch}/pages")
    archives = warc.write_archives(spark.read.parquet(f"{scratch}/pages"), f"{scratch}/warc")
    chunks = warc.read_archives(archives).orderBy("record_id", "chunk").collect()
    texts = collections.defaultdict(bytes)
    for c in chunks:
        texts[c.record_id.split(":")[2]] += bytes(c.data)
        assert c.record_type != "response" or c.digest == hashlib.sha256(texts[c.record_id.split(":")[2]]).hexdigest()
    assert texts == {"1": b"short", "2": long.encode(), "3": b"", "4": b"short", "5": b"", "": b""}
    last = {c.record_id.split(":")[2]: c for c in chunks if c.last}
    assert last["3"].record_type == "revisit" and last["3"].refers_to.split(":")[2] == "2"
    assert last["3"].payload_bytes == len(long.encode()) and last["3"].payload_digest == last["2"].digest


def test_kneser_ney_probabilities_sum_to_one(spark):
    counts = spark.createDataFrame([("ab", 3), ("ac", 1), ("bc", 2)], "gram string, c bigint")
    asked = spark.createDataFrame([("ab",), ("ac",), ("az",)], "gram string")
    p = dict(perplexity.probabilities(asked, counts, 2).collect())
    assert abs(p["ab"] + p["ac"] + (perplexity.CODE_POINTS - 2) * p["az"] - 1) < 1e-6


def plain_model(texts, order=perplexity.ORDER):
    """The same kind of model in dictionaries: gives the perplexity of a text."""
    grams = lambda text: [("\0" * (order - 1) + text)[i : i + order] for i in range(len(text))]
    levels = {order: collections.Counter(g for t in texts for g in grams(t))}
    for n in range(order - 1, 0, -1):
        levels[n] = collections.Counter(g[1:] for g in levels[n + 1])
    contexts = {}
    for n, counts in levels.items():
        n1, n2, n3, n4 = (sum(c == i for c in counts.values()) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        off = [1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5]
        off = [min(max(d, 0.05), i + 0.95) for i, d in enumerate(off)]
        totals = collections.defaultdict(lambda: [0, 0.0])
        for g, c in counts.items():
            totals[g[:-1]][0] += c
            totals[g[:-1]][1] += off[min(c, 3) - 1]
        contexts[n] = off, totals

    def p(gram):
        if not gram:
            return 1 / perplexity.CODE_POINTS
        off, totals = contexts[len(gram)]
        if gram[:-1] not in totals:
            return p(gram[1:])
        total, taken = totals[gram[:-1]]
        c = levels[len(gram)][gram]
        return ((c - off[min(c, 3) - 1]) if c else 0) / total + taken / total * p(gram[1:])

    return lambda text: math.exp(-sum(math.log(p(g)) for g in grams(text)) / len(text))


def test_perplexity_equals_a_plain_model_and_rises_with_disorder(spark, scratch, monkeypatch):
    """Sentences made up for the test; in the last two texts their words, or characters beyond the alphabet, are out of place."""
    monkeypatch.setattr(perplexity, "PART_CHARS", 700)  # so that texts are cut into parts
    r = random.Random(5)
    nouns, verbs = ["the old miller", "a young sailor", "our neighbour", "the tall baker"], ["sells warm bread", "mends torn nets", "waits by the door"]
    sentence = lambda: f"{r.choice(nouns)} {r.choice(verbs)} {r.choice(['every morning', 'when it rains', 'after the fair'])}. "
    texts = {i: "".join(sentence() for _ in range(30)) for i in range(40)}
    words = texts[39].split()
    r.shuffle(words)
    texts |= {40: " ".join(words), 41: texts[38][:200] + "漢字🙂\1é" * 3}
    spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id bigint, text string, lang string").write.parquet(f"{scratch}/docs")
    trusted = spark.createDataFrame([(i,) for i in range(30)], "doc_id bigint")
    found = {x.doc_id: x for x in perplexity.score(spark.read.parquet(f"{scratch}/docs"), trusted).collect()}
    plain = plain_model([texts[i] for i in range(30) if zlib.crc32(str(i).encode()) % perplexity.HELD_OUT])
    for i, text in texts.items():
        assert found[i].perplexity == pytest.approx(plain(text), rel=1e-4)
    assert found[40].perplexity > 1.5 * max(found[i].perplexity for i in range(40)) and not found[40].kept


def test_perplexity_asks_once_for_what_neighbouring_tasks_share(spark, scratch, monkeypatch):
    asked = []
    monkeypatch.setattr(perplexity, "for_tasks", lambda df, name, f=perplexity.for_tasks: (asked.append((name, df.count())), f(df, name))[1])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")  # a scan task for each file
    try:
        text = prose(7, 200)
        docs = spark.createDataFrame([(i, text, "en") for i in range(40)], "doc_id bigint, text string, lang string")
        docs.repartition(40, "doc_id").write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/docs")
        docs = spark.read.parquet(f"{scratch}/docs")
        assert docs.rdd.getNumPartitions() == 40
        found = perplexity.score(docs, docs.select("doc_id")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    grams = {("\0" * 5 + text)[i : i + 6] for i in range(len(text))}
    assert dict(asked)["log-probabilities"] == len(grams) * spark.sparkContext.defaultParallelism
    assert len(found) == 40 and len({r.perplexity for r in found}) == 1


def test_perplexity_tells_junk_from_prose(spark, scratch):
    junk = "".join(random.Random(1).choices("#$%&XQZ018!", k=500))
    rows = [(i, prose(i, 100), "en") for i in range(60)] + [(100, junk, "en"), (101, None, None), (102, "", "en")]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{scratch}/docs")
    trusted = spark.createDataFrame([(i,) for i in range(40)], "doc_id bigint")
    found = {r.doc_id: r for r in perplexity.score(spark.read.parquet(f"{scratch}/docs"), trusted).collect()}
    assert not found[100].kept and found[101].perplexity is None and not found[102].kept
    assert sum(found[i].kept for i in range(60)) > 50


def test_empty_tables(nothing, scratch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    results = [
        exact.exact_duplicates(nothing),
        near.near_duplicates(nothing),
        repeats.remove_repeats(nothing),
        language.identify(nothing),
        quality_rules.apply_rules(nothing),
        mixing.mixed(nothing),
        byte_bpe.round_trip(nothing, ranks),
        token_counts.count_tokens(nothing, pieces, scratch),
        perplexity.score(nothing, nothing.select("doc_id")),
        warc.read_archives(warc.write_archives(nothing, scratch, "doc_id", "source", "text")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
