"""The corpus pipeline on a small table with planted cases."""

import os

import corpus_pipeline
from corpus_pipeline import STAGES
from tests.llm.conftest import by_id


def test_stages_keep_columns_and_drop_copies(documents, spark, odd_texts):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = " ".join(f"word{i}" for i in range(300))
    secret = "made up for the test: password=abcdef123456 end"
    docs = documents(odd_texts + [base, base + " more", base.replace(" ", "\n"), secret, "dup", "dup"],
                     ids=[*range(len(odd_texts)), 100, 101, 102, 103, 104, 104])
    steps = dict(STAGES)
    columns = docs.columns
    exact = steps["exact copies"](spark, docs, folder)
    assert exact.columns == columns and {100, 101, 103, 104} <= set(by_id(exact)) and 102 not in by_id(exact)
    near = steps["near copies"](spark, docs, folder)
    assert near.columns == columns and not {101, 102} & set(by_id(near)) and {0, 1, 2, 100} <= set(by_id(near))
    assert near.where("doc_id = 104").count() == 1
    masked = by_id(steps["secrets"](spark, docs, folder))
    assert masked[103]["text"] == "made up for the test: [secret] end" and masked[0]["text"] is None
    assert steps["quality"](spark, docs, folder).columns == columns
    for name, stage in STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0, name


def test_whole_run(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    assert 100 < packed.select("doc_id").distinct().count() < 200
