"""From raw documents to packed training sequences, one stage after another.

Each stage takes the session, its predecessor's documents and the data folder.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.llm.common import read_table, stage_table
from cadence.llm.language import keep_english
from cadence.llm.lines import drop_boilerplate
from cadence.llm.packing import pack_stage
from cadence.llm.simhash import keep_one_of_each_group

STAGES = [
    ("language", keep_english),
    ("repeated lines", drop_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
