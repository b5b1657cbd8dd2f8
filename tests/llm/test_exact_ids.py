"""Large ids stay exact beside a missing one in every operator that hands rows to Python."""

import pytest

from staysort.llm import  warc
from staysort.llm.common import staged

IDS = [None, (1 << 60) + 1, (1 << 60) + 3, (1 << 53) + 1]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, f"some text {n}") for n, i in enumerate(IDS)], "doc_id long, text string").coalesce(1)


def test_page_ids(spark, docs, tmp_path):
    pages = docs.selectExpr("doc_id as page_id", "'u' as url", "text as html")
    index = warc.write_archives(pages, f"file://{tmp_path}/archives")
    assert {r["page_id"] for r in warc.read_records(index).collect()} == set(IDS)
