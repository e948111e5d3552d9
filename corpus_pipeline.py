"""From raw documents to token ids: filter, de-duplicate, pseudonymize, mix, encode.

``run(spark, tables_dir)`` applies the stages to ``documents``. The rows of each stage but the last
are written below ``spark.checkpoint.dir`` and read back as the next stage's input; these stages
return the columns they are given. Reading back does not keep the order of rows, so the last
stage puts them in mixture order again and adds their positions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.mixing import mixed_order
from keyedflow.llm.ngram_join import linked_documents
from keyedflow.llm.piece_codec import encode_texts, model_bytes
from keyedflow.llm.pseudonyms import pseudonymize_documents
from keyedflow.llm.quality import score_quality
from keyedflow.llm.stored import Stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return score_quality(docs).where("quality_keep").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates.

    Near duplicates share 0.8 or more of their five-word n-grams. Rows that repeat the kept
    document's id go as well; rows without an id stay.
    """
    first = linked_documents(docs, words=5, percent=80).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi")
    repeated = first.join(docs.groupBy("doc_id").count().where("count > 1"), "doc_id").select("doc_id")
    return (kept.join(repeated, "doc_id", "left_anti")
            .unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
            .unionByName(docs.where("doc_id is null")).select(*docs.columns))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonymize_documents(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in the order of the source mixture."""
    return mixed_order(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's place in the mixture and its SentencePiece ids, in mixture order."""
    return encode_texts(mixed_order(docs, keep_position=True), model_bytes(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("source mixture", mix_by_weight),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of ``tables_dir`` after all stages, in the order of ``mix_position``."""
    stored = Stored(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    *earlier, (_, last) = STAGES
    for _, stage in earlier:
        docs = stored(stage(spark, docs, tables_dir))
    return last(spark, docs, tables_dir).withColumn("n_ids", F.size("ids"))
