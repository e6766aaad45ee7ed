import random

from tests.llm.odd_rows import no_documents, odd_documents
from tierflow.llm import line_chunks as lc


def lines(rng, n):
    return [f"line {rng.randrange(10**9)} ends" for _ in range(n)]


def test_pairs_are_the_same_wherever_a_passage_stands():
    rng = random.Random(1)
    shared = lines(rng, 40)
    a, b = lines(rng, 5) + shared, lines(rng, 8) + shared
    for text in ("", "\n\n", "x", "\n".join(a)):
        assert lc.without(text.encode(), {lc.piece_hash(b"other")}) == text.encode()
    one, two = ({pair for _, _, pair in lc.line_pairs("\n".join(t).encode().split(b"\n"))} for t in (a, b))
    assert len({line for pair in one & two for line in pair.split(b"\n")}) == 40


def test_chunks_are_cut_at_the_same_lines_wherever_a_passage_stands():
    rng = random.Random(3)
    passage = [line.encode() for line in lines(rng, 400)]
    cut = [{c for _, _, c in lc.line_chunks([b"x"] * above + passage)} for above in (0, 1, 13)]
    assert len(cut[0]) > 30 and all(len(cut[0] & other) >= len(cut[0]) - 1 for other in cut)
    assert 5 < 400 / len(lc.chunk_ends(passage)) < 12 and lc.chunk_ends([]) == []


def plain_removal(texts):
    """Lines go by comparing each document with all that have a smaller id."""
    known, left = set(), {}
    for i, text in sorted(texts.items()):
        rows = text.split("\n")
        pairs, first, drop = list(zip(rows, rows[1:])), {}, set()
        for k, pair in enumerate(pairs):
            if pair in known or k - first.setdefault(pair, k) > 1:
                drop |= {k, k + 1}
        known |= set(pairs)
        left[i] = "\n".join(row for k, row in enumerate(rows) if k not in drop)
    return left


def test_removal_matches_comparison_of_all_documents(spark):
    rng = random.Random(8)
    source, texts = lines(rng, 300), {}
    for i in range(150):
        parts = [source[a:a + rng.randrange(1, 40)] for a in rng.choices(range(300), k=rng.randrange(1, 4))]
        texts[i] = "\n".join(sum(([*part, *lines(rng, rng.randrange(3))] for part in parts), []))
    found = lc.drop_repeated_chunks(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5))
    assert {r.doc_id: r.text for r in found.collect()} == plain_removal(texts)


def test_short_passages_between_other_lines_go_whole(spark):
    rng = random.Random(5)
    texts, want = {}, {}
    for k in range(40):
        passage = lines(rng, 2 + k % 4)
        if k % 3 == 0:
            passage.insert(1, "")
        for i in (2 * k, 2 * k + 1):
            above, below = lines(rng, 1 + k % 3), lines(rng, 1 + k % 2)
            texts[i] = "\n".join(above + passage + below)
            want[i] = "\n".join(above + below) if i % 2 else texts[i]
    left = lc.drop_repeated_chunks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in left.collect()} == want


def test_overlapping_passages_leave_every_line_once(spark):
    texts = [(1, "a\nb"), (2, "u\na\nb\nc\nv"), (3, "b\nc\n"), (4, "u\na\nb\nc\nv\n\n"), (5, "x\nx\nx"), (6, "x\ny")]
    left = lc.drop_repeated_chunks(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in left.collect()} == {1: "a\nb", 2: "u\nc\nv", 3: "", 4: "", 5: "x\nx\nx", 6: "x\ny"}


def test_repeated_passages_stay_at_their_first_place(spark):
    rng = random.Random(2)
    passage = lines(rng, 60)
    own = {i: (lines(rng, 6), lines(rng, 6)) for i in range(30)}
    texts = {i: "\n".join(a + passage * (i % 2) + b) for i, (a, b) in own.items()}
    texts[40] = texts[1]
    texts[41] = "\n".join(passage + passage)
    left = {r.doc_id: r.text for r in lc.drop_repeated_chunks(spark.createDataFrame(
        list(texts.items()), "doc_id long, text string")).collect()}
    assert left[1] == texts[1] and left[40] == ""
    for i in range(0, 30, 2):
        assert left[i] == texts[i]
    for i in range(3, 30, 2):
        assert set(own[i][0][:-1] + own[i][1]) <= set(left[i].split("\n"))
        assert len(set(passage) & set(left[i].split("\n"))) < 20
    assert len(left[41].split("\n")) < 20


def test_single_lines_and_own_repeats(spark):
    same = spark.createDataFrame([(1, "a shared line"), (2, "a shared line"), (3, "a shared line\n\n")], "doc_id long, text string")
    assert sorted(r.text for r in lc.drop_repeated_chunks(same).collect()) == ["a shared line"] * 2 + ["a shared line\n\n"]
    assert lc.without(b"a\nb\na\nb", {lc.piece_hash(b"other")}) == b"a\nb"


def test_odd_rows(spark):
    docs = odd_documents(spark, [(8, "first\nsecond\nthird"), (9, "first\nsecond\nthird")])
    left = lc.drop_repeated_chunks(docs)
    assert left.columns == docs.columns and left.count() == 12
    texts = {r.doc_id: r for r in left.collect()}
    assert texts[1].text is None and texts[2].text == "" and texts[8].text == "first\nsecond\nthird"
    assert len(texts[9].text) < len(texts[8].text) and texts[9].hashes == "x"
    assert lc.drop_repeated_chunks(no_documents(spark)).count() == 0
