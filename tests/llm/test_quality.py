import random
import re
from collections import Counter

from tests.llm.odd_rows import no_documents, odd_documents
from tierflow.llm import quality_rules as qr
from tierflow.llm import site_quality


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    again = sum(line in lines[:n] for n, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)


def corpus(n=900):
    """Made-up rows: good prose, and bad rows full of symbols or capitals; every third is labelled."""
    rng, docs = random.Random(9), []
    for i in range(n):
        words = [rng.choice("alpha beta gamma delta of the and to river stone cloud green".split()) for _ in range(rng.randrange(5, 80))]
        good = rng.random() < 0.8
        text = " ".join(words) if good else " ".join(w.upper() + "!!" if i % 2 else w + "$$$" for w in words)
        docs.append((i, text.replace(" the", ".\n", i % 3), int(good)))
    return docs


def tables(spark, docs):
    return (spark.createDataFrame([d[:2] for d in docs], "doc_id long, text string"),
            spark.createDataFrame([(i, q) for i, _, q in docs if i % 3 == 0] + [(None, 1), (5, None), (7, 9)], "doc_id long, quality int"))


def test_statistics_and_held_out_accuracy(spark):
    rows = corpus()
    docs, labels = tables(spark, rows)
    model = qr.train_on(docs, labels)
    found = {r.doc_id: r for r in qr.apply_rules(docs, model).collect()}
    held_out = right = 0
    for i, text, good in rows:
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed and r.quality >= 0.5)
        if i % 3:
            held_out += 1
            right += (r.quality >= 0.5) == (good == 1)
    assert right >= 0.98 * held_out
    kept = qr.keep_good(docs, model)
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}


def test_repeated_runs():
    rng = random.Random(1)
    for _ in range(200):
        text = " ".join(rng.choice("ab") for _ in range(rng.randrange(60)))
        assert qr.repeated_words(qr.split_words(text).hashes) == plain_counts(text)[4]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    for r in qr.apply_rules(docs, None).collect():
        assert r.quality is None and r.kept == (r.n_words >= 20 and not r.base_failed)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(texts[r.doc_id])
               for r in qr.apply_rules(docs, None).collect() if r.doc_id)
    assert qr.keep_good(docs, None).columns == docs.columns
    assert qr.train_on(docs, spark.createDataFrame([], "doc_id long, quality int")) is None
    assert qr.apply_rules(no_documents(spark), None).count() == 0
    assert site_quality.classify(docs, None).count() == 10
    assert site_quality.classify(no_documents(spark), None).count() == 0


def test_sites_move_unclear_documents_and_sparse_sites_hardly_do(spark):
    rng = random.Random(2)
    good, bad = "alpha beta gamma delta river stone", "SPAM!! WIN$$$ CASH$$$ NOW!! CLICK!!"
    rows = []
    for i in range(1200):
        host, p_bad = [("clean", 0.05), ("farm", 0.95), ("mixed", 0.5)][i % 3]
        path = "a" if i % 2 else "b"
        text = " ".join(rng.choice((bad if rng.random() < p_bad else good).split()) for _ in range(1)) + " " + \
            " ".join(rng.choice((bad if rng.random() < p_bad else good).split()) for _ in range(20))
        rows.append((i, text, host, path))
    unclear = "alpha SPAM!! beta CASH$$$"
    rows += [(5000, unclear, "clean", "a"), (5001, unclear, "farm", "a"), (5002, unclear, "new", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(t.count("$") + t.count("!") < 20)) for i, t, _, _ in rows if i < 900], "doc_id long, quality int")
    found = {r.doc_id: r for r in site_quality.classify(docs, qr.train_on(docs, labels)).collect()}
    assert found[5000].p_text == found[5001].p_text == found[5002].p_text
    assert found[5001].quality < found[5002].quality < found[5000].quality
    mean = sum(r.p_text for r in found.values()) / len(found)
    assert abs(found[5002].p_host - mean) < 0.02 < abs(found[5001].p_host - mean)


def plain_weight(groups):
    """``groups``: for each parent, lists of the probabilities of its groups."""
    flat = [g for parent in groups for g in parent]
    within = sum(sum((p - sum(g) / len(g)) ** 2 for p in g) for g in flat) / sum(len(g) - 1 for g in flat)
    around = room = 0
    for parent in groups:
        everyone = sum(parent, [])
        around += sum(len(g) * (sum(g) / len(g) - sum(everyone) / len(everyone)) ** 2 for g in parent)
        room += len(everyone) - sum(len(g) ** 2 for g in parent) / len(everyone)
    spread = (around - (len(flat) - len(groups)) * within) / room
    return min(1000, max(1, within / spread)) if spread > 0 else 1000


def test_site_probabilities_match_plain_counting(spark, monkeypatch):
    rng = random.Random(5)
    rates = {"a": (0.8, 0.7, 0.9), "b": (0.2, 0.5), "c": (0.6,)}
    rows = [(h, str(k), min(0.99, max(0.01, rng.gauss(rate, 0.15)))) for h, own in rates.items() for k, rate in enumerate(own) for _ in range(30 + 9 * k)]
    docs = spark.createDataFrame([(i, "", h, p, x) for i, (h, p, x) in enumerate(rows)], "doc_id long, text string, source string, lang string, p double")
    monkeypatch.setattr(site_quality, "document_evidence", lambda docs, model, host, path: docs.selectExpr("doc_id", "source host", "lang path", "p"))
    own = {h: [[x for a, b, x in rows if (a, b) == (h, str(k))] for k in range(len(own))] for h, own in rates.items()}
    for_host, for_path = plain_weight([[sum(g, []) for g in own.values()]]), plain_weight(list(own.values()))
    mean = sum(x for *_, x in rows) / len(rows)
    for r in site_quality.classify(docs, None).collect():
        h, path, p = rows[r.doc_id]
        host, section = sum(own[h], []), own[h][int(path)]
        p_host = (sum(host) - p + for_host * mean) / (len(host) - 1 + for_host)
        p_path = (sum(section) - p + for_path * p_host) / (len(section) - 1 + for_path)
        odds = p / (1 - p) * p_path / (1 - p_path) / (mean / (1 - mean))
        assert max(abs(r.p_host - p_host), abs(r.p_path - p_path), abs(r.quality - odds / (1 + odds))) < 1e-6


def test_pages_become_documents_with_their_sites(spark):
    pages = spark.createDataFrame(
        [(1, "https://Blog.example.com/en/12?page=2#top", "<html><style>p{}</style><nav><a>Home</a></nav><p>One<br>two</p><!-- <p>x</p> --></html>"),
         (2, "http://example.com/12", "<SCRIPT>var t='</p>'</SCRIPT >three < four"), (3, "http://[bad", None), (4, None, ""),
         (5, "https://example.com/a/b/", "<script>never closed")], "page_id long, url string, html string")
    found = {r.doc_id: (r.host, r.path, r.text and r.text.split()) for r in site_quality.pages_as_documents(pages).collect()}
    assert found == {1: ("blog.example.com", "en", ["One", "two"]), 2: ("example.com", None, ["three", "<", "four"]),
                     3: (None, None, None), 4: (None, None, ""), 5: ("example.com", "a", ["never", "closed"])}
    assert site_quality.classify(site_quality.pages_as_documents(pages), None, "host", "path").count() == 5


def test_sections_that_are_like_their_hosts_lean_on_them(spark):
    rows = [(h, float(s), n) for h, s, n in [("a", 90, 100), ("a", 90, 100), ("b", 10, 100), ("b", 10, 100)]]
    groups = spark.createDataFrame([(s, s * s / n + 5, float(n), 2 * s, 2.0 * n) for _, s, n in rows], "s double, q double, n double, all_s double, all_n double")
    assert site_quality._strength(groups) == site_quality.STRENGTH[1]
