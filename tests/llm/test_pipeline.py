import os

import corpus_pipeline
from cohortlab.sources.tables import read_table


def test_stages_keep_the_columns_and_the_last_packs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    raw = docs = read_table(spark, data_dir, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.write_table(stage(spark, docs, data_dir), "test_stage")
        assert docs.dtypes == raw.dtypes
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    packed = corpus_pipeline.packing(spark, docs, data_dir)
    assert packed.select("doc_id").distinct().count() == counts[-1]
