"""The stages take effect one after another on the small tables."""

import corpus_pipeline as cp
from staysort.llm.common import table


def test_stages_pass_documents_on(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    columns, rows = docs.columns, [docs.count()]
    for name, stage in cp.STAGES[:-1]:
        docs = cp.staged(stage(spark, docs, small_dir), "test-stage")
        assert docs.columns == columns, name
        rows.append(docs.count())
    assert rows[0] >= rows[1] > rows[2] == rows[3] and rows[4] != rows[3]
    tokens = cp.encode(spark, docs, small_dir)
    assert tokens.count() == rows[4] and tokens.where("length(token_ids) > 0").count() > 0


def test_odd_documents(spark, odd_dir):
    assert cp.run(spark, odd_dir).count() > 0
