"""Aligned tokens, token files and vector codes against plain Python, on rows made up here."""

import collections
import hashlib
import io
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from stowage.llm import alignment, token_files, vector_codes

SCHEMA = "doc_id bigint, text string, _id string, ids int, task int, start int, pairs string"
LONG = " ".join(random.Random(3).choices(["tokeniser", "naïve", "of", "Grüße", "x1", "東京", "don't", "  ", "\n"], k=60_000))
TEXTS = [
    (3, "The tokenisation of unusual words, e.g. antidisestablishmentarianism, differs."),
    (1, "The tokenisation of unusual words"),
    (None, "no id <|endoftext|> <s> here"),
    (4, None),
    (5, ""),
    (7, " \t\n"),
    (7, "same id"),
    (7, "same id"),
    (8, "a lower one eighth block ▁ is not spelled out"),
    (9, "🙂 Grüße é  x \x1c y\x85z 漢字"),
    (10, LONG),
    (2, "x" * 3000),
]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame([(*row, "x", 1, 2, 3, "y") for row in TEXTS], SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def brute_alignment():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}

    def piece(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    found, holders = [], collections.Counter()
    for _, text in TEXTS:
        ids = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        pieces = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]], [piece(i) for i in ids[1]]
        if not text or any(b"".join(p) != f" {text}".encode() for p in pieces):
            found.append(None)
            continue
        groups, links, at, ends = [([], [])], [], [0, 0], [len(pieces[0][0]), len(pieces[1][0])]
        while True:
            links.append((ids[0][at[0]], ids[1][at[1]]))
            smaller = [k for k in (0, 1) if ends[k] == min(ends)]
            for k in smaller:
                groups[-1][k].append(ids[k][at[k]])
                at[k] += 1
                ends[k] += len(pieces[k][at[k]]) if at[k] < len(ids[k]) else 0
            if len(smaller) == 2:
                if at[0] == len(ids[0]):
                    break
                groups.append(([], []))
        holders.update(set(links))
        found.append((ids, groups, links))
    return found, holders


def test_alignment_matches_a_walk_over_all_tokens(docs):
    walked, holders = brute_alignment()
    highest = collections.Counter()
    for (a, _), n in holders.items():
        highest[a] = max(highest[a], n)
    expected = []
    for (i, _), found in zip(TEXTS, walked, strict=True):
        if found is None:
            expected.append((str(i), 0, 0, 0, 0, 0, 0, ""))
            continue
        ids, groups, links = found
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        best = sum(holders[p] == highest[p[0]] for p in links)
        expected.append((str(i), *map(len, ids), len(groups), len(links), best, sum(holders[p] for p in links), hashlib.sha256(text.encode()).hexdigest()))
    got = alignment.align_tokens(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(expected)
    assert sum(x is None for x in walked) == 3  # null, empty, and the piece vocabulary's own mark for a space


def test_irregular_groups_of_random_ends():
    r = random.Random(5)
    for n in (1, 5, 40, 700):
        for density in (0.05, 0.5, 0.95):
            a, b = (sorted({k for k in range(1, n) if r.random() < density} | {n}) for _ in range(2))
            from_a, from_b, groups = alignment.irregular_groups(a, b)
            starts_a, starts_b = [0, *a], [0, *b]
            links = {(i, j) for i in range(len(a)) for j in range(len(b)) if max(starts_a[i], starts_b[j]) < min(a[i], b[j])}
            single = {(a.index(e), b.index(e)) for e in a if e in b and starts_a[a.index(e)] == starts_b[b.index(e)]}
            assert set(zip(from_a, from_b, strict=True)) == links - single and len(groups) == len(set(a) & set(b)) - len(single)


def test_token_files_round_trip(spark, docs, scratch, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BATCH_CHARS", 40)
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    files = token_files.write_token_files(docs, tokenizer("word_bpe_49k.json"), scratch, end_id=2, file_ids=50)
    listed = files.collect()
    assert len(listed) > 2 and sum(f.documents for f in listed) == len(TEXTS)
    found = token_files.read_token_files(files, docs.schema["doc_id"].dataType, with_ids=True).orderBy("start").collect()
    assert [r.doc_id for r in found] == [1, 2, 3, 4, 5, 7, 7, 7, 8, 9, 10, None]
    expected = sorted([str(i), library.encode(t or "", add_special_tokens=False).ids + [2]] for i, t in TEXTS)
    assert sorted([str(r.doc_id), r.ids] for r in found) == expected
    start = 0
    for r in found:
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes()))
        start += r.n_tokens


def test_one_document_is_read_by_itself(tmp_path):
    sizes = random.Random(2).choices([1, 2, 3, 900], k=3000)
    ids = [np.full(n, i % 60000, "<u2") for i, n in enumerate(sizes)]
    writer = token_files.TokenFileWriter(io.FileIO(tmp_path / "f", "w"), pa.string(), 2)
    writer.add(pa.array([f"d{i}" for i in range(3000)]), [x.tobytes() for x in ids])
    assert writer.close() == 3000
    file = token_files.TokenFile(pa.OSFile(str(tmp_path / "f")))
    for i in (0, 1, 511, 512, 1023, 2999):
        assert (file.documents(i, i + 1)[0] == ids[i]).all() and file.start(i) == sum(sizes[:i])
    index = file.boundaries
    assert 8 * (index.low.nbytes + index.high.nbytes + index.marks.nbytes) < 3000 * (math.log2(sum(sizes) / 3000) + 3)
    (tmp_path / "g").write_bytes((tmp_path / "f").read_bytes()[:-5])
    with pytest.raises(ValueError):
        token_files.TokenFile(pa.OSFile(str(tmp_path / "g")))


def brute_codes(rows, parts, entries, rounds):
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            own = collections.defaultdict(list)
            for c in cut:
                own[nearest(c[p], books[p])[1]].append(c[p])
            books[p] = [[sum(x) // len(own[k]) for x in zip(*own[k], strict=True)] if own[k] else e for k, e in enumerate(books[p])]
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    errors = collections.Counter()
    for (_, _, label), f in zip(kept, found, strict=True):
        errors[label] += sum(d for d, _ in f)
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted((str(i), "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f), errors[label], digest) for (i, _, label), f in zip(kept, found, strict=True))


@pytest.mark.parametrize("spread", [0.01, 0.5, 3000.0])
def test_vector_codes_match_plain_rounds(spark, scratch, spread):
    """Tight and loose clusters, and numbers whose squares are too large for exact floats."""
    r = random.Random(7)
    centres = [[r.uniform(-1, 1) for _ in range(6)] for _ in range(9)]
    rows = [(i, [x + r.gauss(0, spread) for x in centres[i % 9]], i % 4 or None) for i in range(700)]
    rows += [(900 + i, rows[3][1], 1) for i in range(200)] + [(None, rows[4][1], 2), (5, rows[5][1], 2), (-1, rows[0][1], None), (-2, rows[0][1], 7)]
    odd = [(-9, None, 1), (-8, [], 1), (-7, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (-6, [math.nan] * 6, 1), (-5, [math.inf] * 6, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int").repartition(3)
    table.write.parquet(scratch)
    got = vector_codes.compress_vectors(spark.read.parquet(scratch), parts=3, entries=5, rounds=3).collect()
    assert sorted((str(x[0]), *x[1:]) for x in got) == brute_codes(rows + odd, 3, 5, 3)


def test_balls_with_one_owner_are_not_opened():
    """In two far clusters nearly all points are counted with their ball."""
    r = np.random.default_rng(1)
    points = np.concatenate([r.integers(0, 50, (500, 4)), r.integers(90000, 90050, (500, 4))])
    trees = vector_codes.Trees(vector_codes._tree_row(points, 2), 2)
    books = np.array([[[0, 0], [90000, 90000]]] * 2)
    assert not len(trees.owners(books)[2]) and len(trees.owners(books)[0]) < 20
    assert trees.totals(books)[:, :, -1].tolist() == [[500, 500]] * 2


def test_empty_tables(spark, docs, scratch):
    docs.where("false").write.parquet(scratch)
    nothing = spark.read.schema(docs.schema).parquet(scratch)
    files = token_files.write_token_files(nothing, tokenizer("word_bpe_49k.json"), f"{scratch}/ids", end_id=2)
    assert token_files.read_token_files(files, docs.schema["doc_id"].dataType).isEmpty()
    assert alignment.align_tokens(nothing, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).isEmpty()
    vectors = spark.createDataFrame([(1, None, 1)], "vec_id int, embedding array<float>, label int")
    assert vector_codes.compress_vectors(vectors).isEmpty()
