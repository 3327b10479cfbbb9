"""Operators on document texts, against plain versions on small rows made up here."""

import os
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from reportflow.llm import components, decontaminate, packing, quality, simhash, substrings, token_counts, token_files, tokens

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
needs_vocabularies = pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR isn't set")
random.seed(5)
WORDS = ["tree", "Stone", "río", "über", "a", "the", "42", "run.", "x\ny", "(so)", "漢字", "don't"]


def words(n):
    return " ".join(random.choices(WORDS, k=n))


SHARED = words(40)
TEXTS = [
    None, "", " \n\t ", "one", "two words", words(30), SHARED, f"{words(9)} {SHARED} {words(9)}", SHARED.upper(), words(30_000),
    "a  b   c \n\n d  ", "\x1c é\u0301 \xa0 <|endoftext|> <|endof", f"{SHARED} {SHARED}", SHARED, "ha " * 60,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a row stored twice, and columns named as the operators name their own."""
    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, part int, spans string").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def path(name):
    return os.path.join(VOCABULARIES, name)


def library_ids(name):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(path(name))
    return [np.array(t.encode(x or "", add_special_tokens=False).ids + [1], "<u4") for x in TEXTS]


@needs_vocabularies
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_give_the_ids_of_whole_texts(name, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 500)  # the memory starts anew all the time
    encoder = tokens.WordEncoder(tokens.read_tokenizer(path(name)))
    for _ in range(3):
        assert encoder.encode([t or "" for t in TEXTS]) == [x[:-1].tobytes() for x in library_ids(name)]


@needs_vocabularies
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_are_cut_only_where_no_piece_crosses(name):
    # Made up of characters that normalisation, letter case or white-space rules treat specially.
    signs = [*"aAbé\u0130ıßΣσ,.'!?=^ \n\t\v\x85\0001\u0662²", "'s", "'re", "\u0301", "\u0338", "  ", "\u00a0", "中文", "\u1112", "\u1161", "<|endoftext|>", "<|", "|>"]
    chance = random.Random(7)
    texts = ["".join(chance.choices(signs, k=chance.randint(0, 30))) for _ in range(5000)] + ["x" * 1000, "é," * 500]
    encoder = tokens.WordEncoder(tokens.read_tokenizer(path(name)))
    whole = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == whole


@needs_vocabularies
def test_packing_round_trip(docs, none):
    want = library_ids("byte_bpe_50k.json")
    packed = packing.pack_documents(docs, path("byte_bpe_50k.json"), window=64)
    pieces = packed.orderBy("doc_id", "start").collect()
    found = {}
    for p in pieces:
        found[p.doc_id] = found.get(p.doc_id, b"") + p.ids
    assert found == {i: x.tobytes() * (2 if i == 3 else 1) for i, x in enumerate(want)}
    whole = packing.sequences(packed).orderBy("sequence_id").collect()
    assert [s.sequence_id for s in whole] == list(range(len(whole)))
    assert all(s.length == 64 for s in whole[:-1]) and sum(s.length for s in whole) == sum(map(len, want)) + len(want[3])
    for s in whole:
        assert len(s.ids) == 4 * s.length and [p.offset for p in s.pieces] == sorted(p.offset for p in s.pieces)
    assert packing.pack_documents(none, path("byte_bpe_50k.json")).count() == 0


@needs_vocabularies
def test_token_files_round_trip(spark, docs, none, tmp_path, monkeypatch):
    want = library_ids("word_bpe_49k.json")
    want.insert(3, want[3])
    token_files.write_token_files(docs, path("word_bpe_49k.json"), f"{tmp_path}/ids")
    rows = token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    starts = np.cumsum([0, *map(len, want)])
    assert [(r.start, r.n_tokens, r.ids_crc32) for r in rows] == [(s, len(x), zlib.crc32(x.tobytes())) for s, x in zip(starts.tolist(), want)]
    every = np.concatenate(want)
    places = spark.createDataFrame([(i,) for i in [*range(0, len(every), 701), len(every), None]], "place long")
    found = token_files.token_at(spark, f"{tmp_path}/ids", places).collect()
    assert {r.place: r.token_id for r in found} == {i: int(every[i]) for i in range(0, len(every), 701)}
    token_files.write_token_files(none, path("word_bpe_49k.json"), f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_segments_hold_ids_of_any_size():
    ids = np.array([0, 255, 256, 65_536, 2**32 - 1, *np.random.default_rng(1).integers(0, 70_000, 5000)], "<u4")
    segment = token_files.Segment(token_files.encode_segment(ids))
    assert segment.ids().tolist() == ids.tolist() == [segment[i] for i in range(len(segment))]
    assert token_files.Segment(token_files.encode_segment(ids[:0])).ids().tolist() == []


@needs_vocabularies
def test_piece_counts_equal_a_unigram_tokenizer(docs, none):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, models

    m = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    pieces = token_counts.read_pieces(path("piece_bpe_32k.model"))
    scores = dict(pieces)
    vocabulary = [(p, scores.get(p, -2e9)) for p in map(m.id_to_piece, range(m.get_piece_size()))]
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    want = {i: len(library.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, pieces).collect()} == want
    assert token_counts.count_tokens(none, pieces).count() == 0


def test_ties_go_to_the_longest_last_piece():
    counter = token_counts.PieceCounter([("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -2.0), ("▁ab", -3.0)])
    assert counter.count("ab") == 1
    assert counter.count("aé") == 1 + len("é".encode())


def test_components_of_chains_and_hubs(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, x) for x in range(101, 160)] + [(7, 7), (200, None)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def linked(fps, bits):
    root = list(range(len(fps)))
    for _ in fps:
        for i, a in enumerate(fps):
            for j, b in enumerate(fps[:i]):
                if (a ^ b).bit_count() <= bits:
                    root[i] = root[j] = min(root[i], root[j])
    return root


@pytest.mark.parametrize("bits", [1, 2, 3, 5])
def test_deletion_variants_find_every_link(spark, bits):
    fps = [random.getrandbits(64) for _ in range(8)]
    for _ in range(40):
        fps.append(random.choice(fps) ^ sum(1 << b for b in random.sample(range(64), random.randint(1, bits + 2))))
    signed = [f - (f >> 63 << 64) for f in fps]
    links = simhash.fingerprint_links(spark.createDataFrame([(f,) for f in set(signed)], "fp long"), bits).collect()
    root = list(range(len(fps)))
    for _ in fps:
        for a, b in links:
            i, j = signed.index(a), signed.index(b)
            root[i] = root[j] = min(root[i], root[j])
    assert [root[signed.index(f)] for f in signed] == [linked(fps, bits)[signed.index(f)] for f in signed]


def test_near_duplicates_of_odd_texts(docs, none):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    root = linked([simhash.fingerprint(t) for t in TEXTS], 3)
    assert {i: r.component_id for i, r in found.items()} == dict(enumerate(root))
    assert root[1] == root[2] == 0 and root[13] == 6
    assert simhash.near_duplicates(docs).count() == len(TEXTS) + 1 and simhash.near_duplicates(none).count() == 0


def test_repeated_passages_equal_brute_force(docs, none):
    split = [(t or "").encode().split() for t in TEXTS]
    first = {}
    for i, w in enumerate(split):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    want = {}
    for i, w in enumerate(split):
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        want[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    found = substrings.remove_repeats(docs)
    assert found.columns == [*docs.columns, "kept", "n_words", "n_removed"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found.collect()} == want
    assert want[13][1] == want[13][0] == want[7][1] and found.count() == len(TEXTS) + 1
    assert substrings.remove_repeats(none).count() == 0


def test_leaks_with_edits_and_blocks(spark, docs, none):
    passage = "Seven grey boats left the harbour before the first light of morning."
    edited = passage.replace("grey", "gray").replace("first ", "first\n\n").upper()
    other = passage.replace("boats", "ships").replace("harbour", "village").replace("light", "sound")
    held = spark.createDataFrame([(90, f"x {edited} y"), (91, other), (92, f"{words(3000)} {passage}"), (93, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, "too short"), (4, ""), (5, passage)], "item_id long, text string")
    for size in (10, decontaminate.BLOCK_BYTES):
        found = decontaminate.find_leaks(docs.select("doc_id", "text").union(held), benchmark, block_bytes=size)
        assert sorted(map(tuple, found.collect())) == [(90, 1, 1), (90, 5, 1), (92, 1, 0), (92, 5, 0)]
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == decontaminate.find_leaks(none, benchmark).count() == 0


@pytest.mark.parametrize("around", [0, 5])
def test_leaks_in_a_million_dashes(around):
    passage = b"some words before " * around + b"-" * 200 + b" and some after" * around
    index = decontaminate.PassageIndex([(7, passage)])
    assert index.search(b"-" * 1_000_000) == {7: 0}
    # Across the end of a slice, and with an edit in the words.
    copy = passage.replace(b"-" * 200, b"-" * 199 + b"+")
    assert index.search(b"x " * (decontaminate.SLICE // 2 - 50) + copy + b" y" * 40_000) == {7: 0 if copy == passage else 1}


def test_leaks_of_parts_and_short_passages(spark):
    passage = " ".join(f"{a} {b}" for a in ("Seven", "grey", "boats", "left", "the", "old") for b in ("harbour", "before", "first", "light"))
    replaced = f"{passage[:105]}something else{passage[120:230]}no more{passage[240:]}"
    held = [
        (1, f"x {passage[:200]} and then"), (2, replaced), (3, f"{'tree ' * 50}{passage[-100:]}"), (4, passage[30:130].replace("light", "night")), (5, passage[:60]),
        (6, passage), (7, "In Paris, 42."), (8, "comparison 142 parish"), (9, "“Paris”—42"), (10, "paris"), (11, ""), (12, None), (13, "to be or\nnot to BE?"),
    ]
    items = [(1, passage), (2, "Paris"), (3, "42"), (4, "To be or not to be"), (5, " "), (6, "42.")]
    found = decontaminate.find_leaks(spark.createDataFrame(held, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    pairs = sorted((r.doc_id, r.item_id) for r in found.collect())
    assert pairs == [(1, 1), (2, 1), (3, 1), (4, 1), (6, 1), (7, 2), (7, 3), (7, 6), (9, 2), (9, 3), (10, 2), (13, 4)]
    # Every stretch of 100 characters is found, wherever it begins in the passage and in the text.
    index = decontaminate.PassageIndex([(1, passage.lower().encode())])
    assert all(index.search(b"-" * (a % 9) + passage.lower().encode()[a : a + 100]) == {1: 0} for a in range(len(passage) - 99))


def test_stages_tell_documents_without_own_ids_apart(spark, tmp_path):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("oak", "elm", "ash", "fir", "yew")]
    shared = " ".join(f"moss{i}" for i in range(20))
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1].upper()), (7, texts[2]), (7, f"{texts[3]} {shared}"), (7, texts[2]), (3, f"{shared} {texts[4]}"), (9, texts[2])]
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, n_chars long")
    spark.createDataFrame([(1, texts[0])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    found = sorted(((r.doc_id, r.text.lower()) for r in single.collect()), key=str)
    assert found == sorted([(None, texts[0]), (None, texts[1]), (7, texts[2]), rows[4], rows[6]], key=str)
    cut = corpus_pipeline.cut_repeated_passages(spark, single, str(tmp_path))
    found = sorted(((r.doc_id, r.text.lower()) for r in cut.collect()), key=str)
    assert found == sorted([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), rows[6]], key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, cut, str(tmp_path))
    assert sorted(((r.doc_id, r.text.lower()) for r in clean.collect()), key=str) == [x for x in found if x[1] != texts[0]]


def test_quality_model_tells_held_out_junk(spark, docs, none):
    good = lambda: words(random.randint(20, 90))
    junk = lambda: " | ".join(random.choices(WORDS, k=random.randint(20, 90))) + "!!"
    rows = [(i, junk() if i % 3 == 0 else good(), int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.train(table, table.where("doc_id < 400").select("doc_id", "label"))
    held = quality.score(table.where("doc_id >= 400"), model).collect()
    assert sum((r.score >= 0.5) == (r.label == 1) for r in held) >= 0.98 * len(held)
    scored = quality.score(docs, model)
    assert scored.count() == len(TEXTS) + 1 and all(0 <= r.score <= 1 for r in scored.collect())
    blank = quality.train(none, table.select("doc_id", "label"))
    assert {r.score for r in quality.score(docs, blank).collect()} == {0.5} and quality.score(none, model).count() == 0


@pytest.mark.parametrize("overlap", [0, 12])
def test_slices_of_long_texts(monkeypatch, overlap):
    monkeypatch.setattr(substrings, "CHUNK_BYTES", 50)
    for text in ["", " ", "a", words(300), "x" * 500, f"{'y' * 200} {words(40)} {'z' * 90}", " " * 300 + words(30)]:
        whole, found = text.encode().split(), []
        for before, part in substrings.slices(text.encode(), overlap):
            assert part == whole[before : before + len(part)] and before <= max(len(found) - overlap, 0)
            found[before:] = part
        assert found == whole


def test_repeats_across_slices(spark, monkeypatch):
    monkeypatch.setattr(substrings, "CHUNK_BYTES", 300)
    numbered = [" ".join(f"{a}{i}" for i in range(400)) for a in "ab"]
    docs = spark.createDataFrame([(1, numbered[0]), (2, f"x {numbered[0]} {numbered[1]}"), (3, numbered[0][:900])], "doc_id long, text string")
    found = {r.doc_id: (r.n_removed, r.kept) for r in substrings.remove_repeats(docs).collect()}
    assert found[1] == (0, numbered[0]) and found[2] == (400, f"x {numbered[1]}") and found[3][0] >= len(numbered[0][:900].split()) - 1


def test_passages_in_a_text_of_50_mb():
    import tracemalloc

    text = "seven grey boats left the old harbour " * 1_400_000
    tracemalloc.start()
    kept, count, removed = substrings.kept_words(text, [(5, 20), (10, 7_000_000)])
    assert (count, removed) == (9_800_000, 7_000_005) and tracemalloc.get_traced_memory()[1] < 8 * len(text)
    tracemalloc.stop()
