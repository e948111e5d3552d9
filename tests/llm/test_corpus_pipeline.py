"""The order of the encoded documents."""

import glob
import tempfile

import pyarrow.parquet as pq

import corpus_pipeline
from keyedflow.llm import mixing


def test_encoded_documents_are_in_mixture_order(spark, monkeypatch):
    """The documents lie in many files of different sizes, which are not read in the order of their names."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, "big" if i % 3 else "small", "word " * (1 + i * 7 % 400)) for i in range(2_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs.repartition(12).write.parquet(f"{folder}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    corpus_pipeline.run(spark, folder).write.parquet(f"{folder}/out")
    got = [r for f in sorted(glob.glob(f"{folder}/out/part-*")) for r in pq.read_table(f).to_pylist()]
    place = {r["doc_id"]: r["mix_position"] for r in mixing.mix_sources(docs).collect()}
    assert [r["doc_id"] for r in got] == sorted(place, key=place.get)
    assert all(r["mix_position"] == place[r["doc_id"]] and r["n_ids"] == len(r["ids"]) for r in got)
