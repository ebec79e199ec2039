"""From raw documents to training sequences.

Documents of low quality go first, then toxic ones, exact copies and near
copies; what is left is packed into sequences.  Each stage takes
``(spark, docs, root)``, where ``root`` is the folder of tables that holds the
labels, and all but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qsoline.llm.common import staged
from qsoline.llm.exact_dedup import drop_exact_duplicates
from qsoline.llm.packing import TOKENIZER_FILE, pack_documents, tokenizer_definition
from qsoline.llm.quality import keep_good_quality, train_quality
from qsoline.llm.simhash import drop_near_duplicates
from qsoline.llm.toxicity import drop_toxic, train_toxicity
from qsoline.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules accept."""
    model = train_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return keep_good_quality(docs, model)


def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a toxic passage."""
    model = train_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return drop_toxic(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near-duplicate texts."""
    return drop_near_duplicates(docs)


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences with their token ids."""
    return pack_documents(docs, tokenizer_definition(None, TOKENIZER_FILE))


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table, each written out before the next."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"pipeline_{name}")
    return docs
