"""The text pipeline: from crawled documents to token files, one stored table per stage.

Run it with ``run(spark, folder)``, where ``folder`` holds the tables ``documents`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chandlery.llm.decontaminate import drop_contaminated
from chandlery.llm.mixing import TRAINING_ORDER, write_in_training_order
from chandlery.llm.near_duplicates import keep_one_of_each_group
from chandlery.llm.quality import keep_good_documents
from chandlery.llm.shared import settle
from chandlery.llm.tokens import token_output
from chandlery.sources import read_table


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents in training order; returns where each document stands in them."""
    return token_output(spark, docs, order=TRAINING_ORDER)


# Each function takes (spark, documents so far, folder of tables) and returns the documents it keeps.
STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", write_in_training_order),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read back by the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
