"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. The last returns the
places of all token pieces in the sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from tradelake.llm.decontamination import without_benchmark_items
from tradelake.llm.line_dedup import documents_without_repeated_lines
from tradelake.llm.near_dedup import one_of_each_group
from tradelake.llm.packing import packed_sequences
from tradelake.llm.tables import read, stored
from tradelake.llm.toxicity import without_toxic

STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", documents_without_repeated_lines),
    ("near dedup", one_of_each_group),
    ("decontamination", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each result is written to the shared folder and read back."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
