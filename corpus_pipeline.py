"""From raw documents to a training stream, in five stages.

Each stage gets the documents that the one before it kept. ``run`` writes what a stage returns
to the shared checkpoint folder and reads it again for the next one. All stages but the last
return documents with the columns of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.disclosure import redact_personal_data
from tidemark.llm.mixing import mix_corpus
from tidemark.llm.near_copies import drop_near_copies
from tidemark.llm.repetition import drop_repetitive
from tidemark.llm.tables import read_table, written

STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("source mixing", mix_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder, which also holds ``benchmark``."""
    documents = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, data_dir), name.replace(" ", "-"))
    return documents
