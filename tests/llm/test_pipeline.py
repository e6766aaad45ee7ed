import numpy as np

import corpus_pipeline
from tierflow.llm import queries


def test_each_stage_takes_effect(spark, small):
    docs = queries.read(spark, small, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small)
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        assert {r.doc_id for r in out.select("doc_id").collect()} <= {r.doc_id for r in docs.select("doc_id").collect()}
        docs = corpus_pipeline.keep(out, name)
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] > 0.6 * counts[0]
    pieces = corpus_pipeline.run(spark, small).collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert all(np.frombuffer(p.ids, "<u4").max() < 49_408 for p in pieces)


def test_queries_keep_every_document(spark, odd):
    ids = sorted(r.doc_id for r in queries.read(spark, odd, "documents").select("doc_id").collect())
    for query in (queries.near_copies, queries.secret_spans, queries.unique_lines, queries.token_files, queries.quality_verdicts,
                  queries.site_quality_verdicts):
        assert sorted(r.doc_id for r in query(spark, odd).collect()) == ids
    for query in (queries.packed_documents, queries.section_token_counts):
        assert sorted({r.doc_id for r in query(spark, odd).collect()}) == ids
    for query in (queries.benchmark_leaks, queries.repeated_paragraphs):
        assert {r.doc_id for r in query(spark, odd).collect()} < set(ids)
