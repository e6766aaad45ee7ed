"""Packing, token-id files and section counts against the tokenizers library itself."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.odd_rows import LONG, no_documents, odd_documents
from tierflow.llm import packing, token_spans, wavelet
from tierflow.llm.tokens import WordTokens, read_definition

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
TEXTS = ["", " ", "  a  b ", "Don't stop, e.g. at 3.5%. \n\n Or: ... now!", "a\xa0 b　c d\x1fe", "x²3 ½ ﬁ ǅ é é. Σας. İ", "tab\t\tand \t mix\r\n  end.  ",
         "<|endoftext|> is text, <|startoftext|>.", "日本語。テキスト 😀😀, ok.", "under_score, a,b.c ,x .y word.) word., (word.", "ÀÖ×÷ø. Ünï, ß."]


def tokenizer(name):
    return Tokenizer.from_file(path(name))


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", FILES)
def test_pieces_give_the_ids_of_whole_texts(name):
    rng = random.Random(4)
    mixed = ["".join(rng.choice(["the", " ", " ", "Word", "Σ", "İx", ".", ",", "\n", "é", "'s", "12", "\t", "!", "%%", "\xa0", "x", "́", "$"])
                     for _ in range(rng.randrange(60))) for _ in range(3000)]
    texts = TEXTS + mixed + [f"{t[:9]}<|endoftext|>{t[9:]}" for t in mixed[:200]]
    whole = tokenizer(name)
    cached = WordTokens(read_definition(path(name)), words_kept=500)
    for text in texts:
        assert np.frombuffer(cached.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)
    assert WordTokens(read_definition(path(name))).encode_all(texts) == [cached.encode(text) for text in texts]
    assert WordTokens(read_definition(path(name)), words_kept=50).encode_all(texts) == [cached.encode(text) for text in texts]
    assert cached.encode_all([]) == [] and cached.encode_all(["", "a"]) == [b"", cached.encode("a")]
    for text in texts[:600]:
        starts = [s for s, _ in whole.encode(text, add_special_tokens=False).offsets]
        assert cached.token_starts(text).tolist() == starts, repr(text)


def plain_best_fit(lengths, window):
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else window) - length)
    return sorted(room)


def test_segment_tree_finds_the_tightest_window():
    rng = random.Random(6)
    for window in (10, 64, 100):
        lengths = [rng.randrange(1, window + 1) for _ in range(400)]
        placed, offsets, room = packing.best_fit(lengths, window)
        assert sorted(room) == plain_best_fit(lengths, window)
        for w in range(len(room)):
            own = sorted((offsets[i], lengths[i]) for i in range(len(lengths)) if placed[i] == w)
            assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]


def test_packed_pieces_hold_every_id_once(spark):
    rng = random.Random(7)
    extra = [(100 + i, " ".join(rng.choice(["alpha", "beta.", "Gamma", "42"]) for _ in range(rng.randrange(1, 90)))) for i in range(400)]
    docs = odd_documents(spark, extra)
    whole = tokenizer(FILES[1])
    rows = packing.pack(docs, path(FILES[1]), 2, window=128, group_tokens=5000).collect()
    want = sorted(([*whole.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect() if r.doc_id != 5))
    by_doc = {}
    for r in sorted(rows, key=lambda r: r.start):
        if r.doc_id != 5:
            by_doc.setdefault((r.doc_id, r.doc_tokens), []).append(r)
    got = [np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() for pieces in by_doc.values()]
    assert sorted(got) == want
    assert len([r for r in rows if r.doc_id == 5]) == 2
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + len(r.ids) // 4
    assert max(sequences.values()) == 128
    assert sum(sequences.values()) > 0.98 * 128 * len(sequences)
    assert packing.pack(no_documents(spark), path(FILES[1]), 2).count() == 0


def test_wavelet_matrix_against_plain_lists():
    rng = np.random.default_rng(8)
    for n, levels in ((1, 1), (513, 3), (3000, 6), (1024, 17)):
        ids = rng.integers(0, 2**levels, n) // rng.integers(1, 4, n)
        m = wavelet.WaveletMatrix.build(ids, levels)
        assert m.decode().tolist() == ids.tolist()
        for token in {*ids[:20].tolist(), 0, 2**levels - 1, 2**levels}:
            places = np.flatnonzero(ids == token).tolist()
            assert m.count(token) == len(places)
            assert m.count(token, n // 2) == sum(p < n // 2 for p in places)
            assert [m.locate(token, k) for k in range(min(9, len(places)))] == places[:9]
            assert m.locate(token, len(places)) == -1
        assert [m.access(i) for i in range(0, n, 97)] == ids[::97].tolist()


def test_token_files_return_every_document_in_order(spark, tmp_path):
    docs = odd_documents(spark, [(50 - i, f"text number {i}, the end") for i in range(30)])
    files, whole = str(tmp_path / "files"), tokenizer(FILES[0])
    wavelet.write_shards(docs, files, path(FILES[0]), 0, shard_bytes=100_000)
    rows = sorted(wavelet.with_starts(wavelet.read_documents(spark, files), files).collect(), key=lambda r: r.start)
    want = [(r.doc_id, [*whole.encode(r.text or "", add_special_tokens=False).ids, 0])
            for r in sorted(docs.collect(), key=lambda r: (r.doc_id or 0, r.text or ""))]
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == want
    assert [r.start for r in rows] == [sum(len(ids) for _, ids in want[:k]) for k in range(len(want))]
    token = want[-1][1][0]
    assert wavelet.count_token(spark, files, token).first().n == sum(ids.count(token) for _, ids in want)
    places = {(r.doc_id, r.position) for r in wavelet.find_token(spark, files, token).collect()}
    assert places == {(i, k) for i, ids in want for k, t in enumerate(ids) if t == token}
    wavelet.write_shards(no_documents(spark), str(tmp_path / "none"), path(FILES[0]), 0)
    assert wavelet.read_documents(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("rule", ["first", "most"])
def test_sections_get_each_token_once(spark, rule):
    whole = tokenizer(FILES[0])
    found = token_spans.section_tokens(odd_documents(spark), path(FILES[0]), rule=rule).collect()
    counts = {}
    for r in found:
        counts[r.doc_id] = counts.get(r.doc_id, 0) + r.n_tokens
    assert counts[4] == len(whole.encode(LONG, add_special_tokens=False).ids)
    assert counts[1] == counts[2] == 0 and counts[5] == 2 * len(whole.encode("one", add_special_tokens=False).ids)
    assert [(r.section, r.start, r.end) for r in found if r.doc_id == 6] == [(0, 0, 16), (1, 16, 27), (2, 27, 37)]
    assert token_spans.section_tokens(no_documents(spark), path(FILES[0])).count() == 0


def plain_owner(start, end, sections, rule):
    shared = [min(end if rule == "most" else start + 1, b) - max(start, a) for a, b in sections]
    return shared.index(max(shared)) if shared and max(shared) > 0 else -1


@pytest.mark.parametrize("rule", ["first", "most"])
def test_tokens_go_to_the_section_that_plain_counting_gives(rule):
    rng = random.Random(11)
    for _ in range(500):
        length = rng.randrange(1, 40)
        tokens = sorted({0, *(rng.randrange(length) for _ in range(rng.randrange(9)))})
        cuts = sorted(rng.sample(range(length + 1), min(length + 1, 2 * rng.randrange(5))))
        sections = list(zip(cuts[::2], cuts[1::2]))
        owners = [plain_owner(a, b, sections, rule) for a, b in zip(tokens, [*tokens[1:], length])]
        found = token_spans.attribute(np.array(tokens), length, sections, rule).tolist()
        assert {s: n for s, _, _, n in found if n} == {s: owners.count(s) for s in owners}, (tokens, sections)


def test_tokens_across_a_boundary_follow_the_rule():
    assert token_spans.attribute(np.array([0]), 8, [(0, 2), (2, 3), (3, 8)], "most").tolist() == [[0, 0, 2, 0], [1, 2, 3, 0], [2, 3, 8, 1]]
    tokens = np.array([0, 4, 9])  # spans 0-4, 4-9, 9-12
    sections = [(0, 6), (6, 12)]
    assert token_spans.attribute(tokens, 12, sections, "first").tolist() == [[0, 0, 6, 2], [1, 6, 12, 1]]
    assert token_spans.attribute(tokens, 12, sections, "most").tolist() == [[0, 0, 6, 1], [1, 6, 12, 2]]
    assert token_spans.attribute(tokens, 12, [(5, 7)], "first").tolist() == [[0, 5, 7, 0], [-1, 0, 12, 3]]
    assert token_spans.attribute(tokens, 12, [], "most").tolist() == [[-1, 0, 12, 3]]
