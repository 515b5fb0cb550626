"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, source_dir)``
and returns a table that is written before the next step reads it. All steps
but the last return the columns of the documents they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast.llm.common import stored, table
from fleetcast.llm.minhash import distinct_corpus
from fleetcast.llm.mixing import mixed_corpus
from fleetcast.llm.packing import packed_corpus
from fleetcast.llm.pseudonyms import private_corpus
from fleetcast.llm.toxicity import civil_corpus

STAGES = [
    ("remove toxic documents", civil_corpus),
    ("keep one of each group of near duplicates", distinct_corpus),
    ("replace personal data", private_corpus),
    ("mix sources", mixed_corpus),
    ("pack sequences", packed_corpus),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents of a corpus folder."""
    docs = table(spark, source_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, source_dir), f"corpus-{i}")
    return docs
