"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and writes its result
as Parquet to the shared folder, so a stopped stage repeats only itself:

1. ``quality_rules`` drops documents that fail a rule of the web policy;
2. ``near_duplicates`` keeps one document of each group of near copies;
3. ``personal_data`` replaces identifiers and the terms that reveal them;
4. ``packed_sequences`` tokenises what is left and packs it into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.minmax_dedup import one_of_each_group
from cropcast.llm.privacy import sanitised
from cropcast.llm.quality_ledger import good_documents
from cropcast.llm.sequence_packing import pack_documents
from cropcast.llm.shared import read_input, stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return good_documents(docs, policy="web-1")


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return one_of_each_group(docs, shingle_words=5, similarity_percent=80)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return sanitised(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents that pass, with their token ids and places in the sequences."""
    docs = read_input(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
