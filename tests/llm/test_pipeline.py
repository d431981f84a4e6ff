import os

import pytest

from docketflow.sources.tables import read_table


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer folder")
def test_stages_take_effect_and_keep_the_columns(spark, small_dir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = read_table(spark, small_dir, "documents")
    counts, columns = [docs.count()], docs.schema
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.schema == columns, name
        counts.append(docs.count())
    assert all(a > b for a, b in zip(counts, counts[1:])) and counts[-1] > counts[0] / 2
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
