"""Prepare a training corpus: from raw documents to packed sequences.

Each stage takes the documents that the one before it kept, and all but the
last return the columns of the ``documents`` table. Between stages the
documents are written as Parquet, so a lost executor never costs more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontaminate, jaccard, packing, quality, repeats
from vitrine.llm.training import held_out, labelled_sample
from vitrine.session import new_run_folder
from vitrine.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that rank below the quality threshold learned from ``labels``."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out("doc_id", 3, 1))
    model = quality.fit(labelled_sample(docs, labels, "quality", quality.SAMPLE_ROWS))
    # The other columns travel as one, so that none is taken for the score.
    others = F.struct(*[c for c in docs.columns if c != "text"])
    scored = quality.score(docs.select("text", others.alias("row")), model)
    return scored.where("score >= 0.5").select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    others = jaccard.similar_groups(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing but blanks is left goes.

    Characters that a cut would split go whole; all others stay as they are. A null text becomes empty.
    """
    cut = repeats.without_repeats(docs, whole_characters=True)
    text = F.col("kept").cast("string")
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.where((F.size("removed") == 0) | text.rlike(r"\S")).select(
        *[(changed[c] if c in changed else F.col("row")[c]).alias(c) for c in docs.columns]
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a run of words with a benchmark item."""
    return decontaminate.without_overlap(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the packed sequences."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
